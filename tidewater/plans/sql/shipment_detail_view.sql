SELECT s.id, v.carrier, v.nom AS vessel, s.etd, s.eta, s.shipment_status, s.deleted_at,
  uc.prenom || ' ' || uc.nom AS createur,
  um.prenom || ' ' || um.nom AS modificateur,
  ud.prenom || ' ' || ud.nom AS suppresseur
FROM shipments s
JOIN vessel_registry v ON s.vessel_id = v.id
LEFT JOIN app_users uc ON uc.id = s.createur_id
LEFT JOIN app_users um ON um.id = s.updated_by_id
LEFT JOIN app_users ud ON ud.id = s.deleted_by_id
