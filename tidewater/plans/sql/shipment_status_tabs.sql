SELECT 'all' AS tab, CAST(count(*) AS BIGINT) AS n FROM shipments WHERE deleted_at IS NULL UNION ALL
SELECT 'in_progress', count(*) FROM shipments WHERE deleted_at IS NULL AND shipment_status = 'Normal' AND ata IS NULL UNION ALL
SELECT 'finished', count(*) FROM shipments WHERE deleted_at IS NULL AND shipment_status = 'Normal' AND ata IS NOT NULL UNION ALL
SELECT 'cancelled', count(*) FROM shipments WHERE deleted_at IS NULL AND shipment_status = 'Cancelled' UNION ALL
SELECT 'deleted', count(*) FROM shipments WHERE deleted_at IS NOT NULL
