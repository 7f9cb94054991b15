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
a AS (SELECT carrier, 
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
  FROM s WHERE NOT cancelled GROUP BY carrier),
k AS (SELECT carrier, n1, 
    CASE WHEN n1 > 0 THEN round(100.0 * num1 / den1, 2) END AS kpi1,
    CASE WHEN n2 > 0 THEN round(100.0 * num2 / den2, 2) END AS kpi2,
    CASE WHEN n3 > 0 THEN round(100.0 * good3 / n3, 2) END AS kpi3,
    CASE WHEN n4 > 0 THEN round(100.0 * bad4 / n4, 2) END AS kpi4,
    CASE WHEN n5 > 0 THEN round(100.0 * late5 / n5, 2) END AS kpi5 FROM a),
l AS (
  SELECT *,
    CASE WHEN kpi1 IS NULL THEN NULL WHEN round(kpi1, 1) >= 95 THEN 1 WHEN round(kpi1, 1) >= 90 THEN 2 ELSE 3 END AS r1,
    CASE WHEN kpi2 IS NULL THEN NULL WHEN round(kpi2, 1) >= 90 THEN 1 WHEN round(kpi2, 1) >= 85 THEN 2 ELSE 3 END AS r2,
    CASE WHEN kpi4 IS NULL THEN NULL WHEN kpi4 <= 10 THEN 1 WHEN kpi4 <= 25 THEN 2 ELSE 3 END AS r4,
    CASE WHEN kpi5 IS NULL THEN NULL WHEN kpi5 <= 15 THEN 1 WHEN kpi5 <= 30 THEN 2 ELSE 3 END AS r5
  FROM k
)
, sc AS (SELECT carrier, CAST(kpi1 AS DOUBLE) AS kpi1, CAST(kpi2 AS DOUBLE) AS kpi2, CAST(kpi4 AS DOUBLE) AS kpi4, CAST(kpi5 AS DOUBLE) AS kpi5,
  CASE greatest(r1, r2, r4, r5) WHEN 3 THEN 'Critical' WHEN 2 THEN 'To monitor' WHEN 1 THEN 'On target' END AS niveau_global,
  CAST(n1 AS BIGINT) AS effectif
FROM l WHERE carrier IS NOT NULL)
SELECT carrier, 'kpi1' AS axis, coalesce(kpi1, 0.0) AS value FROM sc UNION ALL
SELECT carrier, 'kpi2', coalesce(kpi2, 0.0) FROM sc UNION ALL
SELECT carrier, 'kpi4', coalesce(100 - kpi4, 0.0) FROM sc UNION ALL
SELECT carrier, 'kpi5', coalesce(100 - kpi5, 0.0) FROM sc
