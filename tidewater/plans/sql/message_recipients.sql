-- active people with a role whom each user can write to, numbered by role and name
SELECT u.id AS user_id,
       CAST(row_number() OVER (PARTITION BY u.id ORDER BY r.nom_role, p.nom, p.id) AS INTEGER) AS position,
       p.id AS recipient_id, p.login, p.prenom, p.nom, r.nom_role
FROM app_users u
JOIN app_users p ON p.id <> u.id AND p.statut = 'actif'
JOIN user_roles r ON r.id = p.role_id
