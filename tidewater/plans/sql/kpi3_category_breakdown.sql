WITH s AS (
  SELECT sh.id, sh.vessel_id, date_diff('day', sh.etd, sh.atd) AS d, date_diff('day', sh.eta, sh.ata) AS a
  FROM shipments sh
  WHERE sh.deleted_at IS NULL AND NOT coalesce(lower(trim(sh.shipment_status)) = 'cancelled', false)
),
l AS (
  SELECT *,
    CASE WHEN d <= 4 THEN 'On target' WHEN d <= 8 THEN 'To monitor' ELSE 'Critical' END AS ld,
    CASE WHEN a <= 4 THEN 'On target' WHEN a <= 8 THEN 'To monitor' ELSE 'Critical' END AS la
  FROM s WHERE d IS NOT NULL AND a IS NOT NULL
),
c AS (
  SELECT *,
    CASE
      WHEN ld = 'On target' AND la = 'On target' THEN 'Normal'
      WHEN la = 'On target' THEN 'Retard départ - ' || CASE WHEN ld = 'Critical' THEN 'Critical' ELSE 'To Monitor' END
      WHEN ld = 'On target' THEN 'Retard arrivée - ' || CASE WHEN la = 'Critical' THEN 'Critical' ELSE 'To Monitor' END
      ELSE 'Retard départ + arrivée - ' || CASE WHEN ld = 'Critical' OR la = 'Critical' THEN 'Critical' ELSE 'To Monitor' END
    END AS categorie_metier
  FROM l
),
g AS (
  SELECT *, CASE WHEN categorie_metier = 'Normal' THEN 'On target' WHEN categorie_metier LIKE '%- To Monitor' THEN 'To monitor' ELSE 'Critical' END AS niveau_global
  FROM c
),
cats AS (
  SELECT * FROM (VALUES
    ('Normal', 'On target'),
    ('Retard départ - To Monitor', 'To monitor'),
    ('Retard départ - Critical', 'Critical'),
    ('Retard arrivée - To Monitor', 'To monitor'),
    ('Retard arrivée - Critical', 'Critical'),
    ('Retard départ + arrivée - To Monitor', 'To monitor'),
    ('Retard départ + arrivée - Critical', 'Critical')
  ) t(categorie_metier, niveau_global)
)
SELECT cats.categorie_metier, cats.niveau_global, CAST(count(g.id) AS BIGINT) AS n
FROM cats LEFT JOIN g ON g.categorie_metier = cats.categorie_metier
GROUP BY cats.categorie_metier, cats.niveau_global
