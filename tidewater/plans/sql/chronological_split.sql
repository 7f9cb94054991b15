WITH l AS (SELECT id, etd, CASE WHEN date_diff('day', eta, ata) >= 4 THEN 1 ELSE 0 END AS is_delayed
  FROM shipments
  WHERE deleted_at IS NULL AND NOT coalesce(lower(trim(shipment_status)) = 'cancelled', false) AND eta IS NOT NULL AND ata IS NOT NULL),
r AS (SELECT id, row_number() OVER (ORDER BY etd ASC NULLS LAST, id ASC) AS position, count(*) OVER () AS n FROM l)
SELECT id, CASE WHEN position <= floor(0.8 * n + 1e-9) THEN 'train' ELSE 'test' END AS split, CAST(position AS BIGINT) AS position FROM r
