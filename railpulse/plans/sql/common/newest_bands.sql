SELECT unnest(['on_time', 'minor_delay', 'major_delay', 'early']) AS band,
       unnest([count(*) FILTER (abs(delay) <= 60), count(*) FILTER (delay > 60 AND delay <= 300),
               count(*) FILTER (delay > 300), count(*) FILTER (delay < -60)]) AS "count",
       unnest([1, 2, 3, 4]) AS place, count(delay) AS total
FROM newest_trips
HAVING count(delay) > 0
