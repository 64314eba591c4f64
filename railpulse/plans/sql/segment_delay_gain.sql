SELECT from_stop, to_stop, count(*) AS traversals, avg(y - x) AS avg_gain_sec,
       max(y - x) AS max_gain_sec, count(*) FILTER (x <= 60 AND y > 60) AS became_late
FROM delay_pairs
GROUP BY ALL
