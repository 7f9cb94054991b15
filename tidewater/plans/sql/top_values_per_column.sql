WITH p AS (
  SELECT 'port_chargement' AS "column", port_chargement AS value FROM shipments UNION ALL
  SELECT 'port_dechargement', port_dechargement FROM shipments UNION ALL
  SELECT 'pays_destination', pays_destination FROM shipments UNION ALL
  SELECT 'incoterm', incoterm FROM shipments UNION ALL
  SELECT 'frequency', frequency FROM shipments UNION ALL
  SELECT 'month', month FROM shipments UNION ALL
  SELECT 'shipment_status', shipment_status FROM shipments
),
c AS (SELECT "column", value, count(*) AS n FROM p WHERE value IS NOT NULL GROUP BY "column", value),
r AS (SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value ASC) AS rank FROM c)
SELECT "column", value, CAST(n AS BIGINT) AS n, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 10
