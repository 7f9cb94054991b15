SELECT u.id AS user_id, CAST(count(m.id) AS BIGINT) AS unread
FROM app_users u LEFT JOIN messages m ON m.destinataire_id = u.id AND m.lu = 0
GROUP BY u.id
