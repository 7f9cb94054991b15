WITH ev AS (SELECT DISTINCT ON (event_id) * FROM message_events),
rd AS (
  SELECT DISTINCT m.id FROM ev JOIN messages m ON ev.message_id = m.id
  WHERE ev.event_type = 'read' AND ev.user_id = m.destinataire_id
),
cv AS (
  SELECT DISTINCT m.id FROM ev JOIN messages m
    ON ev.user_id = m.destinataire_id AND ev.other_user_id = m.expediteur_id AND m.date_envoi <= ev.event_ts
  WHERE ev.event_type = 'read_conversation'
),
dl AS (
  SELECT DISTINCT m.id FROM ev JOIN messages m ON ev.message_id = m.id
  WHERE ev.event_type = 'delete' AND ev.user_id = m.expediteur_id
)
SELECT m.id, m.expediteur_id, m.destinataire_id,
  CAST(CASE WHEN m.id IN (SELECT id FROM rd) OR m.id IN (SELECT id FROM cv) THEN 1 ELSE m.lu END AS INTEGER) AS lu
FROM messages m WHERE m.id NOT IN (SELECT id FROM dl)
