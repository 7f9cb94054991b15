WITH m AS (SELECT shipment_id, count(*) AS n FROM messages WHERE shipment_id IS NOT NULL GROUP BY shipment_id)
SELECT s.id, CAST(coalesce(m.n, 0) AS BIGINT) AS n_messages, coalesce(m.n, 0) = 0 AS deletable
FROM shipments s LEFT JOIN m ON m.shipment_id = s.id
WHERE s.deleted_at IS NULL
