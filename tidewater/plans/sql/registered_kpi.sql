WITH s AS (
  SELECT sh.etd, sh.port_chargement, sh.port_dechargement, v.carrier, sh.charged_volume AS num, sh.volume_booked AS den
  FROM shipments sh JOIN vessel_registry v ON sh.vessel_id = v.id
  WHERE sh.deleted_at IS NULL AND NOT coalesce(lower(trim(sh.shipment_status)) = 'cancelled', false)
    AND isfinite(sh.charged_volume) AND isfinite(sh.volume_booked) AND sh.volume_booked > 0
),
k AS (
  SELECT 'all' AS group_by, 'all' AS group_value, round(100.0 * sum(num) / sum(den), 2) AS value, count(*) AS n FROM s UNION ALL
  SELECT 'carrier', carrier, round(100.0 * sum(num) / sum(den), 2), count(*) FROM s GROUP BY carrier UNION ALL
  SELECT 'month', CAST(month(etd) AS VARCHAR), round(100.0 * sum(num) / sum(den), 2), count(*) FROM s GROUP BY month(etd) UNION ALL
  SELECT 'port_chargement', port_chargement, round(100.0 * sum(num) / sum(den), 2), count(*) FROM s GROUP BY port_chargement UNION ALL
  SELECT 'port_dechargement', port_dechargement, round(100.0 * sum(num) / sum(den), 2), count(*) FROM s GROUP BY port_dechargement
)
SELECT 'KPI6' AS kpi_id, '% Volume charge / Volume reserve' AS label, group_by, group_value, value, n,
  CASE WHEN value IS NULL THEN NULL WHEN round(value, 1) >= 85 THEN 'On target' WHEN round(value, 1) >= 80 THEN 'To monitor' ELSE 'Critical' END AS level
FROM k WHERE group_value IS NOT NULL
