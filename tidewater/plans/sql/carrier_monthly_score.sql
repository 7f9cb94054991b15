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
a AS (SELECT month(etd) AS month_num, 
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
  FROM s WHERE etd IS NOT NULL GROUP BY month(etd)),
k AS (SELECT month_num, 
    CASE WHEN n1 > 0 THEN round(100.0 * num1 / den1, 2) END AS kpi1,
    CASE WHEN n2 > 0 THEN round(100.0 * num2 / den2, 2) END AS kpi2,
    CASE WHEN n3 > 0 THEN round(100.0 * good3 / n3, 2) END AS kpi3,
    CASE WHEN n4 > 0 THEN round(100.0 * bad4 / n4, 2) END AS kpi4,
    CASE WHEN n5 > 0 THEN round(100.0 * late5 / n5, 2) END AS kpi5 FROM a),
sc AS (SELECT *, round(0.30 * kpi1 + 0.15 * kpi2 + 0.20 * (100 - kpi4) + 0.35 * (100 - kpi5), 1) AS score
  FROM k WHERE kpi1 IS NOT NULL AND kpi2 IS NOT NULL AND kpi4 IS NOT NULL AND kpi5 IS NOT NULL)
SELECT CAST(month_num AS INTEGER) AS month_num,
  ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][month_num] AS mois,
  CAST(score AS DOUBLE) AS score,
  CASE WHEN score >= 80 THEN 'On target' WHEN score >= 65 THEN 'To monitor' ELSE 'Critical' END AS niveau,
  CAST(round(kpi1, 1) AS DOUBLE) AS kpi1, CAST(round(kpi2, 1) AS DOUBLE) AS kpi2,
  CAST(round(kpi4, 1) AS DOUBLE) AS kpi4, CAST(round(kpi5, 1) AS DOUBLE) AS kpi5
FROM sc
