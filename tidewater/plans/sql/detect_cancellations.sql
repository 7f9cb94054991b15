SELECT source_file, line_no,
  CASE WHEN coalesce(upper(trim(etd)) = 'CANCELLED', false) OR coalesce(upper(trim(atd)) = 'CANCELLED', false)
         OR coalesce(upper(trim(eta)) = 'CANCELLED', false) OR coalesce(upper(trim(ata)) = 'CANCELLED', false)
       THEN 'Cancelled' ELSE 'Normal' END AS shipment_status
FROM shipment_file
