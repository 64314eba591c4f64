SELECT row_id, place, regexp_replace(item, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS route_id
FROM alert_file_rows, unnest(string_split(affected_routes, ',')) WITH ORDINALITY AS t (item, place)
WHERE newest
