WITH l AS (
  SELECT s.*, v.carrier
  FROM shipments s LEFT JOIN vessel_registry v ON s.vessel_id = v.id
  WHERE s.deleted_at IS NULL AND NOT coalesce(lower(trim(s.shipment_status)) = 'cancelled', false)
    AND s.eta IS NOT NULL AND s.ata IS NOT NULL
),
f AS (
  SELECT *,
    CASE WHEN volume_booked = 0 OR isnan(volume_booked) OR isinf(volume_booked) THEN NULL ELSE volume_booked END AS vb,
    CASE WHEN confirmed_volume = 0 OR isnan(confirmed_volume) OR isinf(confirmed_volume) THEN NULL ELSE confirmed_volume END AS cf
  FROM l
)
SELECT id, etd, CAST(CASE WHEN date_diff('day', eta, ata) >= 4 THEN 1 ELSE 0 END AS INTEGER) AS is_delayed,
  CAST(transit_time AS DOUBLE) AS transit_time,
  CAST(nullif(regexp_extract(frequency, '(\d+)', 1), '') AS DOUBLE) AS frequency_num,
  vb AS volume_booked, cf AS confirmed_volume, cf / vb AS volume_ratio,
  sin(2 * pi() * month(etd) / 12) AS month_sin, cos(2 * pi() * month(etd) / 12) AS month_cos,
  carrier, port_chargement, port_dechargement, pays_destination
FROM f
