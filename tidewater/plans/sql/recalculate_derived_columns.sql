WITH s AS (
  SELECT id, etd, transit_time,
    coalesce(lower(trim(shipment_status)) = 'cancelled', false) AS cancelled,
    CASE WHEN isnan(volume_booked) OR isinf(volume_booked) THEN NULL ELSE volume_booked END AS vb,
    CASE WHEN isnan(confirmed_volume) OR isinf(confirmed_volume) THEN NULL ELSE confirmed_volume END AS cf,
    CASE WHEN isnan(charged_volume) OR isinf(charged_volume) THEN NULL ELSE charged_volume END AS ch,
    date_diff('day', atd, ata) AS r, date_diff('day', eta, ata) AS e, date_diff('day', etd, atd) AS d
  FROM shipments
)
SELECT id,
  ['Janvier','Février','Mars','Avril','Mai','Juin','Juillet','Août','Septembre','Octobre','Novembre','Décembre'][month(etd)] AS month,
  CAST(year(etd) AS INTEGER) AS year,
  CAST(CASE WHEN NOT cancelled THEN r END AS INTEGER) AS transit_time_reel,
  CAST(CASE WHEN NOT cancelled THEN e END AS INTEGER) AS eta_deviation,
  CAST(CASE WHEN NOT cancelled THEN d END AS INTEGER) AS etd_deviation,
  CAST(CASE WHEN NOT cancelled THEN (CASE WHEN e >= 4 THEN 1 WHEN e < 4 THEN 0 END) END AS INTEGER) AS is_delayed,
  CAST(CASE WHEN NOT cancelled AND ch <> 0 AND cf <> 0 AND cf > 0 THEN round(ch / cf, 4) END AS DOUBLE) AS volume_ratio_loaded,
  CAST(CASE WHEN NOT cancelled AND cf <> 0 AND vb <> 0 AND vb > 0 THEN round(cf / vb, 4) END AS DOUBLE) AS volume_ratio_allocated_booked,
  CASE WHEN cancelled OR r IS NULL OR transit_time IS NULL THEN NULL
    WHEN r > transit_time + 60 THEN 'Retard critique'
    WHEN r > transit_time + 30 THEN 'Retard important'
    WHEN r > transit_time + 5 THEN 'Retard leger'
    ELSE 'A temps' END AS niveau_retard
FROM s
