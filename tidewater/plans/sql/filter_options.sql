WITH c AS (
  SELECT DISTINCT v.carrier AS value FROM shipments s JOIN vessel_registry v ON s.vessel_id = v.id WHERE v.carrier IS NOT NULL
),
p AS (
  SELECT DISTINCT value FROM (SELECT port_chargement AS value FROM shipments UNION ALL SELECT port_dechargement FROM shipments) x
  WHERE value IS NOT NULL AND trim(value, E' \t\n\r') <> ''
),
d AS (
  SELECT DISTINCT strftime(etd, '%Y-%m') AS value FROM shipments WHERE etd IS NOT NULL
)
SELECT 'carrier' AS kind, value, CAST(row_number() OVER (ORDER BY value) AS INTEGER) AS sort_order FROM c UNION ALL
SELECT 'port', value, CAST(row_number() OVER (ORDER BY value) AS INTEGER) FROM p UNION ALL
SELECT 'period', value, CAST(row_number() OVER (ORDER BY value) AS INTEGER) FROM d
