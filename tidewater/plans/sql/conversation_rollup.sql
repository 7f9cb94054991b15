WITH p AS (
  SELECT *, least(expediteur_id, destinataire_id) AS user_a, greatest(expediteur_id, destinataire_id) AS user_b FROM messages
),
r AS (SELECT *, row_number() OVER (PARTITION BY user_a, user_b ORDER BY date_envoi DESC, id DESC) AS rn FROM p)
SELECT user_a, user_b, CAST(count(*) AS BIGINT) AS n_messages,
  max(CASE WHEN rn = 1 THEN id END) AS last_message_id,
  max(CASE WHEN rn = 1 THEN contenu END) AS last_contenu,
  max(CASE WHEN rn = 1 THEN date_envoi END) AS last_date,
  CAST(count(*) FILTER (WHERE destinataire_id = user_a AND lu = 0) AS BIGINT) AS unread_a,
  CAST(count(*) FILTER (WHERE destinataire_id = user_b AND lu = 0) AS BIGINT) AS unread_b
FROM r GROUP BY user_a, user_b
