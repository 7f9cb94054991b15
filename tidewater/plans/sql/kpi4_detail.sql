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
a AS (SELECT count(*) AS t,
  count(*) FILTER (WHERE cancelled) AS c,
  count(*) FILTER (WHERE NOT cancelled AND coalesce(etd_dev, 0) >= 4) AS m,
  count(*) FILTER (WHERE NOT cancelled AND coalesce(etd_dev, 0) < 4) AS nn FROM s),
v AS (SELECT *, CASE WHEN t > 0 THEN round(100.0 * (c + m) / t, 2) END AS valeur FROM a)
SELECT CAST(valeur AS DOUBLE) AS valeur,
  CASE WHEN valeur IS NULL THEN NULL WHEN valeur <= 10 THEN 'On target' WHEN valeur <= 25 THEN 'To monitor' ELSE 'Critical' END AS niveau,
  CAST(t AS BIGINT) AS effectif, CAST(c AS BIGINT) AS nb_annules, CAST(m AS BIGINT) AS nb_modifies, CAST(nn AS BIGINT) AS nb_normaux,
  CAST(CASE WHEN t > 0 THEN round(100.0 * c / t, 1) ELSE 0 END AS DOUBLE) AS pct_annules,
  CAST(CASE WHEN t > 0 THEN round(100.0 * m / t, 1) ELSE 0 END AS DOUBLE) AS pct_modifies,
  CAST(CASE WHEN t > 0 THEN round(100.0 * nn / t, 1) ELSE 0 END AS DOUBLE) AS pct_normaux
FROM v
