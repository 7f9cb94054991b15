SELECT s.id,
  CASE
    WHEN lower(trim(coalesce(s.shipment_status, ''))) = 'cancelled' THEN 'cancelled'
    WHEN s.atd IS NULL AND s.ata IS NULL THEN 'in_progress'
    WHEN s.atd IS NOT NULL AND s.ata IS NOT NULL THEN 'normal'
    ELSE 'other'
  END AS bucket,
  v.carrier, v.nom AS vessel, s.etd, s.atd, s.eta, s.ata
FROM shipments s LEFT JOIN vessel_registry v ON s.vessel_id = v.id
WHERE s.deleted_at IS NULL
