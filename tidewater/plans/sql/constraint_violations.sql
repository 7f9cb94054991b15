WITH refs AS (
    SELECT 'shipments.vessel_id' AS constraint_name, id AS row_id FROM shipments WHERE vessel_id NOT IN (SELECT id FROM vessel_registry)
    UNION ALL SELECT 'shipments.createur_id', id FROM shipments WHERE createur_id NOT IN (SELECT id FROM app_users)
    UNION ALL SELECT 'shipments.updated_by_id', id FROM shipments WHERE updated_by_id NOT IN (SELECT id FROM app_users)
    UNION ALL SELECT 'shipments.deleted_by_id', id FROM shipments WHERE deleted_by_id NOT IN (SELECT id FROM app_users)
    UNION ALL SELECT 'messages.expediteur_id', id FROM messages WHERE expediteur_id NOT IN (SELECT id FROM app_users)
    UNION ALL SELECT 'messages.destinataire_id', id FROM messages WHERE destinataire_id NOT IN (SELECT id FROM app_users)
    UNION ALL SELECT 'messages.shipment_id', id FROM messages WHERE shipment_id NOT IN (SELECT id FROM shipments)
    UNION ALL SELECT 'app_users.role_id', id FROM app_users WHERE role_id NOT IN (SELECT id FROM user_roles)
)
SELECT * FROM refs
UNION ALL SELECT 'app_users.statut', id FROM app_users WHERE statut NOT IN ('actif', 'inactif', 'bloqué')
UNION ALL SELECT 'app_users.login', id FROM app_users WHERE login IN (SELECT login FROM app_users GROUP BY login HAVING count(*) > 1)
UNION ALL SELECT 'user_roles.nom_role', id FROM user_roles WHERE nom_role IN (SELECT nom_role FROM user_roles GROUP BY nom_role HAVING count(*) > 1)
UNION ALL SELECT 'vessel_registry.nom_carrier', id FROM vessel_registry
WHERE (nom, carrier) IN (SELECT (nom, carrier) FROM vessel_registry WHERE nom IS NOT NULL AND carrier IS NOT NULL GROUP BY nom, carrier HAVING count(*) > 1)
