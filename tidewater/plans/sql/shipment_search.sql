SELECT s.id
FROM shipments s
LEFT JOIN vessel_registry v ON s.vessel_id = v.id
LEFT JOIN app_users u ON u.id = s.createur_id
WHERE s.deleted_at IS NULL AND (
  coalesce(contains(lower(v.carrier), 'port'), false) OR coalesce(contains(lower(v.nom), 'port'), false)
  OR coalesce(contains(lower(s.port_chargement), 'port'), false) OR coalesce(contains(lower(s.port_dechargement), 'port'), false)
  OR coalesce(contains(lower(u.prenom), 'port'), false) OR coalesce(contains(lower(u.nom), 'port'), false)
  OR coalesce(contains(lower(u.prenom || ' ' || u.nom), 'port'), false)
)
