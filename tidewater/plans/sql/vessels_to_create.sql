WITH p AS (
  SELECT CASE WHEN vessel IS NULL THEN NULL ELSE array_to_string([CASE WHEN i = 1 OR NOT regexp_matches(substr(regexp_replace(regexp_replace(vessel, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), i - 1, 1), '\p{L}') THEN upper(substr(regexp_replace(regexp_replace(vessel, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), i, 1)) ELSE lower(substr(regexp_replace(regexp_replace(vessel, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), i, 1)) END FOR i IN range(1, length(regexp_replace(regexp_replace(vessel, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) + 1)], '') END AS nom, upper(regexp_replace(regexp_replace(carrier, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS carrier FROM shipment_file
),
k AS (
  SELECT nom, carrier, count(*) AS n_lines FROM p
  WHERE nom IS NOT NULL AND trim(nom) <> '' AND lower(trim(nom)) <> 'nan'
    AND carrier IS NOT NULL AND trim(carrier) <> '' AND lower(trim(carrier)) <> 'nan'
  GROUP BY nom, carrier
)
SELECT k.nom, k.carrier, CAST(k.n_lines AS BIGINT) AS n_lines
FROM k WHERE NOT EXISTS (SELECT 1 FROM vessel_registry v WHERE v.nom = k.nom AND v.carrier = k.carrier)
