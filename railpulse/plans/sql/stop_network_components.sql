WITH RECURSIVE served AS (
    SELECT DISTINCT route_id, stop_id FROM trip_updates WHERE stop_id IS NOT NULL),
neighbours AS (
    SELECT DISTINCT a.stop_id AS here, b.stop_id AS there
    FROM served a JOIN served b USING (route_id)),
reach (stop_id, origin) AS (
    SELECT stop_id, stop_id FROM served
    WHERE stop_id NOT IN (SELECT here FROM neighbours WHERE there < here)
    UNION
    SELECT there, origin FROM reach JOIN neighbours ON here = stop_id),
members AS (SELECT stop_id, min(origin) AS network FROM reach GROUP BY stop_id)
SELECT stop_id, network, network_stops, network_routes
FROM members
JOIN (SELECT network, count(DISTINCT stop_id) AS network_stops,
             count(DISTINCT route_id) AS network_routes
      FROM members JOIN served USING (stop_id) GROUP BY network) USING (network)
