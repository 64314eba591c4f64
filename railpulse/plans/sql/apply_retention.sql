SELECT ingestion_date, count(*) FILTER (stays) AS kept, count(*) FILTER (NOT stays) AS removed,
       min(ingestion_ts) FILTER (stays) AS earliest_kept
FROM (SELECT *, ingestion_ts >= TIMESTAMPTZ '2026-01-15 08:00:00+00' AS stays FROM trips)
GROUP BY ingestion_date
