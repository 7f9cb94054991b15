SELECT createur_id, id, etd,
  CAST(row_number() OVER (PARTITION BY createur_id ORDER BY etd DESC NULLS LAST, id ASC) AS INTEGER) AS position
FROM shipments
