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
)
SELECT CAST(month(etd) AS INTEGER) AS month_num,
  ['Jan','Fév','Mar','Avr','Mai','Jui','Jui','Aoû','Sep','Oct','Nov','Déc'][month(etd)] AS label,
  CAST(count(*) FILTER (WHERE NOT cancelled AND coalesce(etd_dev, 0) < 4) AS BIGINT) AS normal,
  CAST(count(*) FILTER (WHERE NOT cancelled AND coalesce(etd_dev, 0) >= 4) AS BIGINT) AS modifie,
  CAST(count(*) FILTER (WHERE cancelled) AS BIGINT) AS annule
FROM s WHERE etd IS NOT NULL GROUP BY month(etd)
