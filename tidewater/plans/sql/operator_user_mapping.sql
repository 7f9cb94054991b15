WITH o AS (
  SELECT CASE WHEN operateur IS NULL THEN NULL ELSE array_to_string([CASE WHEN i = 1 OR NOT regexp_matches(substr(regexp_replace(regexp_replace(operateur, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), i - 1, 1), '\p{L}') THEN upper(substr(regexp_replace(regexp_replace(operateur, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), i, 1)) ELSE lower(substr(regexp_replace(regexp_replace(operateur, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), i, 1)) END FOR i IN range(1, length(regexp_replace(regexp_replace(operateur, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) + 1)], '') END AS operateur FROM shipment_file
),
c AS (SELECT operateur, count(*) AS n_lines FROM o WHERE operateur IS NOT NULL AND operateur <> '' GROUP BY operateur),
k AS (
  SELECT u.prenom || ' ' || u.nom AS operateur, min(u.id) AS uid
  FROM app_users u JOIN user_roles r ON u.role_id = r.id WHERE r.nom_role = 'tour de contrôle'
  GROUP BY u.prenom || ' ' || u.nom
),
a AS (SELECT min(id) AS admin_id FROM app_users WHERE login = 'admin')
SELECT c.operateur, CAST(coalesce(k.uid, a.admin_id) AS BIGINT) AS user_id, k.uid IS NOT NULL AS matched, CAST(c.n_lines AS BIGINT) AS n_lines
FROM c LEFT JOIN k ON c.operateur = k.operateur CROSS JOIN a
