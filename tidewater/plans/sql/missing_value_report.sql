WITH c AS (
SELECT 'carrier' AS "column", count(*) FILTER (WHERE carrier IS NULL) AS n_null, count(*) FILTER (WHERE carrier IS NOT NULL AND trim(carrier, E' \t\n\r') = '') AS n_blank, count(*) FILTER (WHERE lower(trim(carrier, E' \t\n\r')) IN ('nan','none','n/a','-','*','tbd','tbc','pending','end sep')) AS n_placeholder, count(*) AS n_rows FROM shipment_file
UNION ALL
SELECT 'vessel' AS "column", count(*) FILTER (WHERE vessel IS NULL) AS n_null, count(*) FILTER (WHERE vessel IS NOT NULL AND trim(vessel, E' \t\n\r') = '') AS n_blank, count(*) FILTER (WHERE lower(trim(vessel, E' \t\n\r')) IN ('nan','none','n/a','-','*','tbd','tbc','pending','end sep')) AS n_placeholder, count(*) AS n_rows FROM shipment_file
UNION ALL
SELECT 'port_of_loading' AS "column", count(*) FILTER (WHERE port_of_loading IS NULL) AS n_null, count(*) FILTER (WHERE port_of_loading IS NOT NULL AND trim(port_of_loading, E' \t\n\r') = '') AS n_blank, count(*) FILTER (WHERE lower(trim(port_of_loading, E' \t\n\r')) IN ('nan','none','n/a','-','*','tbd','tbc','pending','end sep')) AS n_placeholder, count(*) AS n_rows FROM shipment_file
UNION ALL
SELECT 'port_of_discharge' AS "column", count(*) FILTER (WHERE port_of_discharge IS NULL) AS n_null, count(*) FILTER (WHERE port_of_discharge IS NOT NULL AND trim(port_of_discharge, E' \t\n\r') = '') AS n_blank, count(*) FILTER (WHERE lower(trim(port_of_discharge, E' \t\n\r')) IN ('nan','none','n/a','-','*','tbd','tbc','pending','end sep')) AS n_placeholder, count(*) AS n_rows FROM shipment_file
UNION ALL
SELECT 'port_of_discharge_country' AS "column", count(*) FILTER (WHERE port_of_discharge_country IS NULL) AS n_null, count(*) FILTER (WHERE port_of_discharge_country IS NOT NULL AND trim(port_of_discharge_country, E' \t\n\r') = '') AS n_blank, count(*) FILTER (WHERE lower(trim(port_of_discharge_country, E' \t\n\r')) IN ('nan','none','n/a','-','*','tbd','tbc','pending','end sep')) AS n_placeholder, count(*) AS n_rows FROM shipment_file
UNION ALL
SELECT 'incoterm' AS "column", count(*) FILTER (WHERE incoterm IS NULL) AS n_null, count(*) FILTER (WHERE incoterm IS NOT NULL AND trim(incoterm, E' \t\n\r') = '') AS n_blank, count(*) FILTER (WHERE lower(trim(incoterm, E' \t\n\r')) IN ('nan','none','n/a','-','*','tbd','tbc','pending','end sep')) AS n_placeholder, count(*) AS n_rows FROM shipment_file
UNION ALL
SELECT 'transit_time' AS "column", count(*) FILTER (WHERE transit_time IS NULL) AS n_null, count(*) FILTER (WHERE transit_time IS NOT NULL AND trim(transit_time, E' \t\n\r') = '') AS n_blank, count(*) FILTER (WHERE lower(trim(transit_time, E' \t\n\r')) IN ('nan','none','n/a','-','*','tbd','tbc','pending','end sep')) AS n_placeholder, count(*) AS n_rows FROM shipment_file
UNION ALL
SELECT 'frequency' AS "column", count(*) FILTER (WHERE frequency IS NULL) AS n_null, count(*) FILTER (WHERE frequency IS NOT NULL AND trim(frequency, E' \t\n\r') = '') AS n_blank, count(*) FILTER (WHERE lower(trim(frequency, E' \t\n\r')) IN ('nan','none','n/a','-','*','tbd','tbc','pending','end sep')) AS n_placeholder, count(*) AS n_rows FROM shipment_file
UNION ALL
SELECT 'etd' AS "column", count(*) FILTER (WHERE etd IS NULL) AS n_null, count(*) FILTER (WHERE etd IS NOT NULL AND trim(etd, E' \t\n\r') = '') AS n_blank, count(*) FILTER (WHERE lower(trim(etd, E' \t\n\r')) IN ('nan','none','n/a','-','*','tbd','tbc','pending','end sep')) AS n_placeholder, count(*) AS n_rows FROM shipment_file
UNION ALL
SELECT 'atd' AS "column", count(*) FILTER (WHERE atd IS NULL) AS n_null, count(*) FILTER (WHERE atd IS NOT NULL AND trim(atd, E' \t\n\r') = '') AS n_blank, count(*) FILTER (WHERE lower(trim(atd, E' \t\n\r')) IN ('nan','none','n/a','-','*','tbd','tbc','pending','end sep')) AS n_placeholder, count(*) AS n_rows FROM shipment_file
UNION ALL
SELECT 'eta' AS "column", count(*) FILTER (WHERE eta IS NULL) AS n_null, count(*) FILTER (WHERE eta IS NOT NULL AND trim(eta, E' \t\n\r') = '') AS n_blank, count(*) FILTER (WHERE lower(trim(eta, E' \t\n\r')) IN ('nan','none','n/a','-','*','tbd','tbc','pending','end sep')) AS n_placeholder, count(*) AS n_rows FROM shipment_file
UNION ALL
SELECT 'ata' AS "column", count(*) FILTER (WHERE ata IS NULL) AS n_null, count(*) FILTER (WHERE ata IS NOT NULL AND trim(ata, E' \t\n\r') = '') AS n_blank, count(*) FILTER (WHERE lower(trim(ata, E' \t\n\r')) IN ('nan','none','n/a','-','*','tbd','tbc','pending','end sep')) AS n_placeholder, count(*) AS n_rows FROM shipment_file
UNION ALL
SELECT 'volume_booked' AS "column", count(*) FILTER (WHERE volume_booked IS NULL) AS n_null, count(*) FILTER (WHERE volume_booked IS NOT NULL AND trim(volume_booked, E' \t\n\r') = '') AS n_blank, count(*) FILTER (WHERE lower(trim(volume_booked, E' \t\n\r')) IN ('nan','none','n/a','-','*','tbd','tbc','pending','end sep')) AS n_placeholder, count(*) AS n_rows FROM shipment_file
UNION ALL
SELECT 'confirmed_volume' AS "column", count(*) FILTER (WHERE confirmed_volume IS NULL) AS n_null, count(*) FILTER (WHERE confirmed_volume IS NOT NULL AND trim(confirmed_volume, E' \t\n\r') = '') AS n_blank, count(*) FILTER (WHERE lower(trim(confirmed_volume, E' \t\n\r')) IN ('nan','none','n/a','-','*','tbd','tbc','pending','end sep')) AS n_placeholder, count(*) AS n_rows FROM shipment_file
UNION ALL
SELECT 'charged_volume' AS "column", count(*) FILTER (WHERE charged_volume IS NULL) AS n_null, count(*) FILTER (WHERE charged_volume IS NOT NULL AND trim(charged_volume, E' \t\n\r') = '') AS n_blank, count(*) FILTER (WHERE lower(trim(charged_volume, E' \t\n\r')) IN ('nan','none','n/a','-','*','tbd','tbc','pending','end sep')) AS n_placeholder, count(*) AS n_rows FROM shipment_file
UNION ALL
SELECT 'month' AS "column", count(*) FILTER (WHERE month IS NULL) AS n_null, count(*) FILTER (WHERE month IS NOT NULL AND trim(month, E' \t\n\r') = '') AS n_blank, count(*) FILTER (WHERE lower(trim(month, E' \t\n\r')) IN ('nan','none','n/a','-','*','tbd','tbc','pending','end sep')) AS n_placeholder, count(*) AS n_rows FROM shipment_file
UNION ALL
SELECT 'operateur' AS "column", count(*) FILTER (WHERE operateur IS NULL) AS n_null, count(*) FILTER (WHERE operateur IS NOT NULL AND trim(operateur, E' \t\n\r') = '') AS n_blank, count(*) FILTER (WHERE lower(trim(operateur, E' \t\n\r')) IN ('nan','none','n/a','-','*','tbd','tbc','pending','end sep')) AS n_placeholder, count(*) AS n_rows FROM shipment_file
)
SELECT "column", CAST(n_null AS BIGINT) AS n_null, CAST(n_blank AS BIGINT) AS n_blank, CAST(n_placeholder AS BIGINT) AS n_placeholder,
  CAST(CASE WHEN n_rows > 0 THEN round((n_null + n_blank + n_placeholder) / n_rows, 4) END AS DOUBLE) AS share_missing FROM c
UNION ALL
SELECT 'TOTAL', CAST(sum(n_null) AS BIGINT), CAST(sum(n_blank) AS BIGINT), CAST(sum(n_placeholder) AS BIGINT),
  CAST(CASE WHEN max(n_rows) > 0 THEN round((sum(n_null) + sum(n_blank) + sum(n_placeholder)) / (max(n_rows) * 17), 4) END AS DOUBLE) FROM c
