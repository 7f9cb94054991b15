WITH s AS (
  SELECT source_file, line_no, CASE WHEN port_of_loading IS NULL THEN NULL ELSE array_to_string([CASE WHEN i = 1 OR NOT regexp_matches(substr(regexp_replace(regexp_replace(port_of_loading, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), i - 1, 1), '\p{L}') THEN upper(substr(regexp_replace(regexp_replace(port_of_loading, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), i, 1)) ELSE lower(substr(regexp_replace(regexp_replace(port_of_loading, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), i, 1)) END FOR i IN range(1, length(regexp_replace(regexp_replace(port_of_loading, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) + 1)], '') END AS pl, CASE WHEN port_of_discharge IS NULL THEN NULL ELSE array_to_string([CASE WHEN i = 1 OR NOT regexp_matches(substr(regexp_replace(regexp_replace(port_of_discharge, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), i - 1, 1), '\p{L}') THEN upper(substr(regexp_replace(regexp_replace(port_of_discharge, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), i, 1)) ELSE lower(substr(regexp_replace(regexp_replace(port_of_discharge, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), i, 1)) END FOR i IN range(1, length(regexp_replace(regexp_replace(port_of_discharge, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) + 1)], '') END AS pd,
    CASE WHEN regexp_matches(trim(transit_time), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(trim(transit_time) AS DOUBLE) END AS tt
  FROM shipment_file
),
r AS (SELECT pl, pd, median(tt) AS rm FROM s WHERE tt IS NOT NULL AND pl IS NOT NULL AND pd IS NOT NULL GROUP BY pl, pd),
g AS (SELECT median(tt) AS gm FROM s)
SELECT s.source_file, s.line_no, s.pl AS port_of_loading, s.pd AS port_of_discharge,
  CAST(coalesce(s.tt, r.rm, g.gm) AS DOUBLE) AS transit_time
FROM s LEFT JOIN r ON s.pl = r.pl AND s.pd = r.pd CROSS JOIN g
