SELECT statut, CAST(count(*) AS BIGINT) AS n FROM app_users GROUP BY statut
