SELECT id,
  CASE WHEN deleted_at IS NOT NULL THEN 'deleted' WHEN shipment_status = 'Cancelled' THEN 'cancelled' ELSE 'active' END AS scope
FROM shipments
