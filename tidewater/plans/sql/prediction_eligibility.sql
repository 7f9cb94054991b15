WITH o AS (
  SELECT s.*, v.carrier FROM shipments s LEFT JOIN vessel_registry v ON s.vessel_id = v.id
  WHERE s.deleted_at IS NULL AND NOT coalesce(lower(trim(s.shipment_status)) = 'cancelled', false) AND s.ata IS NULL
),
m AS (
  SELECT id, list_filter([
    CASE WHEN transit_time IS NULL OR transit_time = 0 THEN 'transit_time' END,
    CASE WHEN volume_booked IS NULL OR isnan(volume_booked) OR isinf(volume_booked) OR volume_booked = 0 THEN 'volume_booked' END,
    CASE WHEN confirmed_volume IS NULL OR isnan(confirmed_volume) OR isinf(confirmed_volume) OR confirmed_volume = 0 THEN 'confirmed_volume' END,
    CASE WHEN port_chargement IS NULL OR trim(port_chargement, E' \t\n\r') = '' THEN 'port_chargement' END,
    CASE WHEN port_dechargement IS NULL OR trim(port_dechargement, E' \t\n\r') = '' THEN 'port_dechargement' END,
    CASE WHEN pays_destination IS NULL OR trim(pays_destination, E' \t\n\r') = '' THEN 'pays_destination' END,
    CASE WHEN etd IS NULL THEN 'etd' END,
    CASE WHEN frequency IS NULL OR trim(frequency, E' \t\n\r') = '' THEN 'frequency' END,
    CASE WHEN carrier IS NULL OR trim(carrier, E' \t\n\r') = '' THEN 'carrier' END
  ], lambda x: x IS NOT NULL) AS missing FROM o
)
SELECT id, len(missing) = 0 AS eligible, missing FROM m
