SELECT count(nanos) AS updates_with_delay,
       sign(sum(nanos)) * ((abs(sum(nanos)) + 3000000000 * count(nanos))
                           // (6000000000 * count(nanos))) / 10 AS avg_delay_min,
       sign(max(nanos)) * ((abs(max(nanos)) + 3000000000) // 6000000000) / 10 AS max_delay_min,
       sign(min(nanos)) * ((abs(min(nanos)) + 3000000000) // 6000000000) / 10 AS min_delay_min
FROM newest_trips
HAVING count(nanos) > 0
