WITH l AS (
  SELECT s.*, v.carrier, CASE WHEN date_diff('day', s.eta, s.ata) >= 4 THEN 1 ELSE 0 END AS y
  FROM shipments s LEFT JOIN vessel_registry v ON s.vessel_id = v.id
  WHERE s.deleted_at IS NULL AND NOT coalesce(lower(trim(s.shipment_status)) = 'cancelled', false) AND s.eta IS NOT NULL AND s.ata IS NOT NULL
),
r AS (SELECT *, row_number() OVER (ORDER BY etd ASC NULLS LAST, id ASC) AS position, count(*) OVER () AS n FROM l),
t AS (SELECT * FROM r WHERE position <= floor(0.8 * n + 1e-9)),
p AS (SELECT avg(CAST(y AS DOUBLE)) AS prior FROM t),
st AS (
  SELECT 'carrier' AS feature, carrier AS value, y FROM t UNION ALL
  SELECT 'port_chargement', port_chargement, y FROM t UNION ALL
  SELECT 'port_dechargement', port_dechargement, y FROM t UNION ALL
  SELECT 'pays_destination', pays_destination, y FROM t
),
g AS (SELECT feature, value, count(*) AS n, avg(CAST(y AS DOUBLE)) AS mean FROM st GROUP BY feature, value),
nulls AS (
  SELECT f.feature FROM (VALUES ('carrier'), ('port_chargement'), ('port_dechargement'), ('pays_destination')) f(feature)
  WHERE NOT EXISTS (SELECT 1 FROM g WHERE g.feature = f.feature AND g.value IS NULL)
)
SELECT feature, value, CAST(n AS BIGINT) AS n, CASE WHEN value IS NOT NULL THEN mean END AS mean,
  CASE WHEN value IS NULL THEN prior
    ELSE (1.0 / (1.0 + exp(-(n - 20) / 1.0))) * mean + (1 - 1.0 / (1.0 + exp(-(n - 20) / 1.0))) * prior END AS encoding
FROM g CROSS JOIN p
UNION ALL
SELECT feature, NULL, CAST(0 AS BIGINT), NULL, prior FROM nulls CROSS JOIN p
