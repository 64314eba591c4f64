SELECT count(*) AS "count" FROM trip_updates
