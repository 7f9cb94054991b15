WITH m AS (SELECT source_file, line_no, trim(month) AS m FROM shipment_file),
n AS (SELECT *, regexp_replace(m, '\s+\d{2}$', '') AS stem FROM m)
SELECT source_file, line_no,
  CASE WHEN m IS NULL THEN NULL
    WHEN list_position(['january','february','march','april','may','june','july','august','september','october','november','december'], lower(stem)) IS NOT NULL AND upper(substr(stem, 1, 1)) || lower(substr(stem, 2)) = upper(substr(lower(stem), 1, 1)) || substr(lower(stem), 2)
      THEN ['Janvier','Février','Mars','Avril','Mai','Juin','Juillet','Août','Septembre','Octobre','Novembre','Décembre'][list_position(['january','february','march','april','may','june','july','august','september','october','november','december'], lower(stem))]
    ELSE upper(substr(stem, 1, 1)) || lower(substr(stem, 2)) END AS month,
  CAST(CASE WHEN regexp_matches(m, '\d{2}$') THEN 2000 + CAST(regexp_extract(m, '(\d{2})$', 1) AS INTEGER) END AS INTEGER) AS year
FROM n
