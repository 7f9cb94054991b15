WITH s AS (
  SELECT sh.*, v.id IS NOT NULL AS known, coalesce(sh.shipment_status = 'Normal', false) AS normal
  FROM shipments sh LEFT JOIN vessel_registry v ON sh.vessel_id = v.id
),
c AS (
  SELECT id, list_filter([
    CASE WHEN port_chargement IS NULL OR trim(port_chargement, E' \t\n\r') = '' THEN 'port_chargement_missing' END,
    CASE WHEN port_dechargement IS NULL OR trim(port_dechargement, E' \t\n\r') = '' THEN 'port_dechargement_missing' END,
    CASE WHEN pays_destination IS NULL OR trim(pays_destination, E' \t\n\r') = '' THEN 'pays_destination_missing' END,
    CASE WHEN lower(trim(port_chargement)) = lower(trim(port_dechargement)) THEN 'ports_equal' END,
    CASE WHEN frequency IS NOT NULL AND NOT regexp_full_match(lower(trim(frequency)), '\d+j') THEN 'frequency_format' END,
    CASE WHEN incoterm IS NOT NULL AND incoterm NOT IN ('CIF', 'FOB', 'CFR', 'DAP', 'FCA') THEN 'incoterm_invalid' END,
    CASE WHEN shipment_status IS NULL OR shipment_status NOT IN ('Normal', 'Cancelled') THEN 'status_invalid' END,
    CASE WHEN NOT known THEN 'vessel_unknown' END,
    CASE WHEN normal AND etd IS NULL THEN 'etd_missing' END,
    CASE WHEN normal AND eta IS NULL THEN 'eta_missing' END,
    CASE WHEN normal AND (transit_time IS NULL OR transit_time <= 0) THEN 'transit_time_invalid' END,
    CASE WHEN normal AND incoterm IS NULL THEN 'incoterm_missing' END,
    CASE WHEN normal AND (volume_booked IS NULL OR isnan(volume_booked) OR volume_booked <= 0) THEN 'volume_booked_invalid' END,
    CASE WHEN normal AND (confirmed_volume IS NULL OR isnan(confirmed_volume) OR confirmed_volume <= 0) THEN 'confirmed_volume_invalid' END,
    CASE WHEN normal AND etd >= eta THEN 'etd_not_before_eta' END,
    CASE WHEN normal AND atd >= ata THEN 'atd_not_before_ata' END,
    CASE WHEN normal AND charged_volume IS NOT NULL AND NOT isnan(charged_volume) AND charged_volume <= 0 THEN 'charged_volume_invalid' END
  ], lambda x: x IS NOT NULL) AS violations
  FROM s
)
SELECT id, violations, len(violations) = 0 AS valid FROM c
