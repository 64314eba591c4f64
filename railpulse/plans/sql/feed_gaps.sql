SELECT feed, ingestion_ts AS gap_start, lead(ingestion_ts) OVER polls AS gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_sec,
       n AS rows_before, lead(n) OVER polls AS rows_after
FROM (SELECT 'trip_updates' AS feed, 25 AS allowed, ingestion_ts, count(*) AS n
      FROM trip_updates GROUP BY ALL
      UNION ALL
      SELECT 'service_alerts', 75, ingestion_ts, count(*) FROM service_alerts GROUP BY ALL)
WINDOW polls AS (PARTITION BY feed ORDER BY ingestion_ts)
QUALIFY gap_end > gap_start + to_minutes(allowed)
