SELECT DISTINCT * FROM shipment_file
