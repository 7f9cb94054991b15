WITH s AS (
  SELECT sh.etd, sh.port_chargement, sh.port_dechargement, v.carrier,
    date_diff('day', sh.etd, sh.atd) AS d, date_diff('day', sh.eta, sh.ata) AS a
  FROM shipments sh LEFT JOIN vessel_registry v ON sh.vessel_id = v.id
  WHERE sh.deleted_at IS NULL AND NOT coalesce(lower(trim(sh.shipment_status)) = 'cancelled', false)
),
g AS (
  SELECT 'all' AS group_by, 'all' AS group_value, d, a FROM s UNION ALL
  SELECT 'carrier', carrier, d, a FROM s UNION ALL
  SELECT 'month', CAST(month(etd) AS VARCHAR), d, a FROM s UNION ALL
  SELECT 'port_chargement', port_chargement, d, a FROM s UNION ALL
  SELECT 'port_dechargement', port_dechargement, d, a FROM s
)
SELECT group_by, group_value,
  CASE WHEN d <= 4 THEN 'On target' WHEN d <= 8 THEN 'To monitor' ELSE 'Critical' END AS niveau_etd_deviation,
  CASE WHEN a <= 4 THEN 'On target' WHEN a <= 8 THEN 'To monitor' ELSE 'Critical' END AS niveau_delay_days,
  count(*) AS n
FROM g
WHERE d IS NOT NULL AND a IS NOT NULL AND group_value IS NOT NULL
GROUP BY ALL
