WITH p AS (
  SELECT id, date_envoi, CAST(timezone('UTC', date_envoi) AS DATE) AS day,
    least(expediteur_id, destinataire_id) AS a, greatest(expediteur_id, destinataire_id) AS b
  FROM messages
),
o AS (SELECT *, lag(day) OVER (PARTITION BY a, b ORDER BY date_envoi, id) AS prev FROM p)
SELECT id, day, prev IS NULL OR prev <> day AS new_day FROM o
