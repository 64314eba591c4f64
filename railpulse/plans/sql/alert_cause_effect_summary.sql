SELECT cause, effect, count(*) AS alerts, count(*) FILTER (active_period_end IS NULL) AS open_ended,
       avg(listed) AS avg_listed_min, max(listed) AS max_listed_min
FROM (SELECT *, (epoch_us(ingestion_ts) - epoch_us(min(ingestion_ts) OVER alert)) / 6e7 AS listed
      FROM service_alerts WHERE alert_id IS NOT NULL
      WINDOW alert AS (PARTITION BY alert_id)
      QUALIFY row_number() OVER (alert ORDER BY ingestion_ts DESC, cause DESC, effect DESC,
                                                active_period_end DESC) = 1)
GROUP BY ALL
