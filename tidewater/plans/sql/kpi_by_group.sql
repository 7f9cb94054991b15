WITH s AS (
  SELECT sh.id, sh.etd, sh.atd, sh.eta, sh.ata, sh.port_chargement, sh.port_dechargement, v.carrier,
    CASE WHEN isnan(sh.volume_booked) OR isinf(sh.volume_booked) THEN NULL ELSE sh.volume_booked END AS vb,
    CASE WHEN isnan(sh.confirmed_volume) OR isinf(sh.confirmed_volume) THEN NULL ELSE sh.confirmed_volume END AS cf,
    CASE WHEN isnan(sh.charged_volume) OR isinf(sh.charged_volume) THEN NULL ELSE sh.charged_volume END AS ch,
    coalesce(lower(trim(sh.shipment_status)) = 'cancelled', false) AS cancelled,
    date_diff('day', sh.etd, sh.atd) AS etd_dev,
    date_diff('day', sh.eta, sh.ata) AS eta_dev
  FROM shipments sh JOIN vessel_registry v ON sh.vessel_id = v.id
  WHERE sh.deleted_at IS NULL
),
g AS (
  SELECT 'carrier' AS group_by, carrier AS group_value, * FROM s UNION ALL
  SELECT 'month', CAST(month(etd) AS VARCHAR), * FROM s UNION ALL
  SELECT 'port_chargement', port_chargement, * FROM s UNION ALL
  SELECT 'port_dechargement', port_dechargement, * FROM s
),
a AS (SELECT group_by, group_value, 
    count(*) FILTER (WHERE NOT cancelled AND ch IS NOT NULL AND cf IS NOT NULL AND cf > 0) AS n1,
    sum(ch) FILTER (WHERE NOT cancelled AND ch IS NOT NULL AND cf IS NOT NULL AND cf > 0) AS num1,
    sum(cf) FILTER (WHERE NOT cancelled AND ch IS NOT NULL AND cf IS NOT NULL AND cf > 0) AS den1,
    count(*) FILTER (WHERE NOT cancelled AND cf IS NOT NULL AND vb IS NOT NULL AND vb > 0) AS n2,
    sum(cf) FILTER (WHERE NOT cancelled AND cf IS NOT NULL AND vb IS NOT NULL AND vb > 0) AS num2,
    sum(vb) FILTER (WHERE NOT cancelled AND cf IS NOT NULL AND vb IS NOT NULL AND vb > 0) AS den2,
    count(*) FILTER (WHERE NOT cancelled AND etd_dev IS NOT NULL AND eta_dev IS NOT NULL) AS n3,
    count(*) FILTER (WHERE NOT cancelled AND etd_dev <= 4 AND eta_dev <= 4) AS good3,
    count(*) AS n4,
    count(*) FILTER (WHERE cancelled OR coalesce(etd_dev, 0) >= 4) AS bad4,
    count(*) FILTER (WHERE NOT cancelled AND eta_dev IS NOT NULL) AS n5,
    count(*) FILTER (WHERE NOT cancelled AND eta_dev >= 4) AS late5
  FROM g WHERE group_value IS NOT NULL GROUP BY group_by, group_value),
k AS (SELECT group_by, group_value, n1, n2, n4, n5, 
    CASE WHEN n1 > 0 THEN round(100.0 * num1 / den1, 2) END AS kpi1,
    CASE WHEN n2 > 0 THEN round(100.0 * num2 / den2, 2) END AS kpi2,
    CASE WHEN n3 > 0 THEN round(100.0 * good3 / n3, 2) END AS kpi3,
    CASE WHEN n4 > 0 THEN round(100.0 * bad4 / n4, 2) END AS kpi4,
    CASE WHEN n5 > 0 THEN round(100.0 * late5 / n5, 2) END AS kpi5 FROM a),
long AS (
  SELECT 'KPI1' AS kpi_id, group_by, group_value, kpi1 AS value, n1 AS n FROM k UNION ALL
  SELECT 'KPI2', group_by, group_value, kpi2, n2 FROM k UNION ALL
  SELECT 'KPI4', group_by, group_value, kpi4, n4 FROM k UNION ALL
  SELECT 'KPI5', group_by, group_value, kpi5, n5 FROM k
)
SELECT kpi_id, group_by, group_value, CAST(value AS DOUBLE) AS value, CAST(n AS BIGINT) AS n,
  CASE
    WHEN value IS NULL THEN NULL
    WHEN kpi_id = 'KPI1' THEN (CASE WHEN round(value, 1) >= 95 THEN 'On target' WHEN round(value, 1) >= 90 THEN 'To monitor' ELSE 'Critical' END)
    WHEN kpi_id = 'KPI2' THEN (CASE WHEN round(value, 1) >= 90 THEN 'On target' WHEN round(value, 1) >= 85 THEN 'To monitor' ELSE 'Critical' END)
    WHEN kpi_id = 'KPI4' THEN (CASE WHEN value <= 10 THEN 'On target' WHEN value <= 25 THEN 'To monitor' ELSE 'Critical' END)
    ELSE (CASE WHEN value <= 15 THEN 'On target' WHEN value <= 30 THEN 'To monitor' ELSE 'Critical' END)
  END AS level
FROM long WHERE n > 0
