WITH s AS (
  SELECT coalesce(lower(trim(shipment_status)) = 'cancelled', false) AS c, transit_time AS t,
    date_diff('day', atd, ata) AS r0, date_diff('day', eta, ata) AS e0
  FROM shipments WHERE deleted_at IS NULL
),
b AS (
  SELECT c, CASE WHEN NOT c THEN r0 END AS r, CASE WHEN NOT c THEN e0 END AS e,
    CASE WHEN c OR r0 IS NULL OR t IS NULL THEN NULL
      WHEN r0 > t + 60 THEN 'Retard critique' WHEN r0 > t + 30 THEN 'Retard important'
      WHEN r0 > t + 5 THEN 'Retard leger' ELSE 'A temps' END AS lvl
  FROM s
),
q AS (SELECT quantile_cont(r, 0.25) AS q1, quantile_cont(r, 0.75) AS q3 FROM b)
SELECT
  CAST(count(*) AS BIGINT) AS total_lignes,
  CAST(count(*) FILTER (WHERE c) AS BIGINT) AS cancelled,
  CAST(count(*) FILTER (WHERE e >= 4) AS BIGINT) AS is_delayed_1,
  CAST(count(*) FILTER (WHERE e < 4) AS BIGINT) AS is_delayed_0,
  CAST(count(*) FILTER (WHERE e IS NULL) AS BIGINT) AS is_delayed_unknown,
  CAST(count(*) FILTER (WHERE lvl = 'Retard critique') AS BIGINT) AS retard_critique,
  CAST(count(*) FILTER (WHERE lvl = 'Retard important') AS BIGINT) AS retard_important,
  CAST(count(*) FILTER (WHERE lvl = 'Retard leger') AS BIGINT) AS retard_leger,
  CAST(count(*) FILTER (WHERE lvl = 'A temps') AS BIGINT) AS a_temps,
  CAST(count(*) FILTER (WHERE r < q1 - 1.5 * (q3 - q1) OR r > q3 + 1.5 * (q3 - q1)) AS BIGINT) AS outliers_transit,
  CAST(round(median(r), 1) AS DOUBLE) AS transit_reel_median,
  CAST(round(median(e), 1) AS DOUBLE) AS eta_deviation_median
FROM b, q
