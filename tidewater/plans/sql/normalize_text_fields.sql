SELECT source_file, line_no,
  upper(regexp_replace(regexp_replace(carrier, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS carrier,
  CASE WHEN vessel IS NULL THEN NULL ELSE array_to_string([CASE WHEN i = 1 OR NOT regexp_matches(substr(regexp_replace(regexp_replace(vessel, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), i - 1, 1), '\p{L}') THEN upper(substr(regexp_replace(regexp_replace(vessel, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), i, 1)) ELSE lower(substr(regexp_replace(regexp_replace(vessel, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), i, 1)) END FOR i IN range(1, length(regexp_replace(regexp_replace(vessel, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) + 1)], '') END AS vessel,
  CASE WHEN port_of_loading IS NULL THEN NULL ELSE array_to_string([CASE WHEN i = 1 OR NOT regexp_matches(substr(regexp_replace(regexp_replace(port_of_loading, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), i - 1, 1), '\p{L}') THEN upper(substr(regexp_replace(regexp_replace(port_of_loading, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), i, 1)) ELSE lower(substr(regexp_replace(regexp_replace(port_of_loading, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), i, 1)) END FOR i IN range(1, length(regexp_replace(regexp_replace(port_of_loading, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) + 1)], '') END AS port_of_loading,
  CASE WHEN port_of_discharge IS NULL THEN NULL ELSE array_to_string([CASE WHEN i = 1 OR NOT regexp_matches(substr(regexp_replace(regexp_replace(port_of_discharge, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), i - 1, 1), '\p{L}') THEN upper(substr(regexp_replace(regexp_replace(port_of_discharge, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), i, 1)) ELSE lower(substr(regexp_replace(regexp_replace(port_of_discharge, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), i, 1)) END FOR i IN range(1, length(regexp_replace(regexp_replace(port_of_discharge, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) + 1)], '') END AS port_of_discharge,
  CASE WHEN port_of_discharge_country IS NULL THEN NULL ELSE array_to_string([CASE WHEN i = 1 OR NOT regexp_matches(substr(regexp_replace(regexp_replace(port_of_discharge_country, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), i - 1, 1), '\p{L}') THEN upper(substr(regexp_replace(regexp_replace(port_of_discharge_country, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), i, 1)) ELSE lower(substr(regexp_replace(regexp_replace(port_of_discharge_country, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), i, 1)) END FOR i IN range(1, length(regexp_replace(regexp_replace(port_of_discharge_country, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) + 1)], '') END AS port_of_discharge_country,
  upper(regexp_replace(regexp_replace(incoterm, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS incoterm,
  CASE WHEN regexp_extract(lower(regexp_replace(regexp_replace(frequency, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '(\d+)', 1) <> '' THEN CAST(CAST(regexp_extract(lower(regexp_replace(regexp_replace(frequency, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '(\d+)', 1) AS BIGINT) * (CASE WHEN contains(lower(regexp_replace(regexp_replace(frequency, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), 'semaine') OR contains(lower(regexp_replace(regexp_replace(frequency, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), 'week') THEN 7 ELSE 1 END) AS VARCHAR) || 'j' ELSE lower(regexp_replace(regexp_replace(frequency, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) END AS frequency,
  CASE WHEN operateur IS NULL THEN NULL ELSE array_to_string([CASE WHEN i = 1 OR NOT regexp_matches(substr(regexp_replace(regexp_replace(operateur, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), i - 1, 1), '\p{L}') THEN upper(substr(regexp_replace(regexp_replace(operateur, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), i, 1)) ELSE lower(substr(regexp_replace(regexp_replace(operateur, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), i, 1)) END FOR i IN range(1, length(regexp_replace(regexp_replace(operateur, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) + 1)], '') END AS operateur
FROM shipment_file
