SELECT source_file, line_no,
  CASE WHEN volume_booked IS NULL OR trim(volume_booked) IN ('', '*', '-') THEN NULL WHEN contains(trim(volume_booked), '->') THEN (CASE WHEN list_count([CASE WHEN regexp_matches(trim(p), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(trim(p) AS DOUBLE) END FOR p IN str_split(trim(volume_booked), '->')]) = len(str_split(trim(volume_booked), '->')) THEN list_sum([CASE WHEN regexp_matches(trim(p), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(trim(p) AS DOUBLE) END FOR p IN str_split(trim(volume_booked), '->')]) / len(str_split(trim(volume_booked), '->')) END) ELSE CASE WHEN regexp_matches(trim(volume_booked), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(trim(volume_booked) AS DOUBLE) END END AS volume_booked,
  CASE WHEN confirmed_volume IS NULL OR trim(confirmed_volume) IN ('', '*', '-') THEN NULL WHEN contains(trim(confirmed_volume), '->') THEN (CASE WHEN list_count([CASE WHEN regexp_matches(trim(p), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(trim(p) AS DOUBLE) END FOR p IN str_split(trim(confirmed_volume), '->')]) = len(str_split(trim(confirmed_volume), '->')) THEN list_sum([CASE WHEN regexp_matches(trim(p), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(trim(p) AS DOUBLE) END FOR p IN str_split(trim(confirmed_volume), '->')]) / len(str_split(trim(confirmed_volume), '->')) END) ELSE CASE WHEN regexp_matches(trim(confirmed_volume), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(trim(confirmed_volume) AS DOUBLE) END END AS confirmed_volume,
  CASE WHEN charged_volume IS NULL OR trim(charged_volume) IN ('', '*', '-') THEN NULL WHEN contains(trim(charged_volume), '->') THEN (CASE WHEN list_count([CASE WHEN regexp_matches(trim(p), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(trim(p) AS DOUBLE) END FOR p IN str_split(trim(charged_volume), '->')]) = len(str_split(trim(charged_volume), '->')) THEN list_sum([CASE WHEN regexp_matches(trim(p), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(trim(p) AS DOUBLE) END FOR p IN str_split(trim(charged_volume), '->')]) / len(str_split(trim(charged_volume), '->')) END) ELSE CASE WHEN regexp_matches(trim(charged_volume), '^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(trim(charged_volume) AS DOUBLE) END END AS charged_volume
FROM shipment_file
