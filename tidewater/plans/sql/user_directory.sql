WITH a AS (SELECT count(*) FILTER (WHERE statut = 'actif') AS n FROM app_users)
SELECT u.id, u.login, u.prenom, u.nom, u.statut, r.nom_role,
  CAST(a.n - CASE WHEN u.statut = 'actif' THEN 1 ELSE 0 END AS BIGINT) AS n_recipients
FROM app_users u JOIN user_roles r ON u.role_id = r.id CROSS JOIN a
