WITH sides AS (
  SELECT expediteur_id AS user_id, destinataire_id AS other_user_id, true AS sent, * FROM messages
  UNION ALL
  SELECT destinataire_id, expediteur_id, false, * FROM messages WHERE destinataire_id <> expediteur_id
)
SELECT s.user_id, s.id AS message_id,
  row_number() OVER (PARTITION BY s.user_id ORDER BY s.date_envoi DESC, s.id DESC) AS position,
  s.sent, s.other_user_id, u.prenom || ' ' || u.nom AS other_name, s.contenu, s.date_envoi, s.lu,
  s.shipment_id, sh.port_chargement, sh.port_dechargement, sh.etd
FROM sides s
LEFT JOIN app_users u ON u.id = s.other_user_id
LEFT JOIN shipments sh ON sh.id = s.shipment_id
