SELECT * FROM hotels WHERE (latitude IS NULL OR longitude IS NULL OR contains(latitude, 'NA') OR contains(longitude, 'NA')) OR NOT COALESCE((regexp_matches(regexp_replace(latitude, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND TRY_CAST(regexp_replace(latitude, '^\s+|\s+$', '', 'g') AS DOUBLE) BETWEEN -90 AND 90) AND (regexp_matches(regexp_replace(longitude, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND TRY_CAST(regexp_replace(longitude, '^\s+|\s+$', '', 'g') AS DOUBLE) BETWEEN -180 AND 180), FALSE)
