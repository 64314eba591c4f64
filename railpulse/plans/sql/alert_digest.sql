SELECT row_number() OVER (ORDER BY row_id) AS alert_no,
       substring(nullif(header_text, ''), 1, 80) AS header,
       nullif(affected_routes, '') AS affected_routes, active_period_start,
       count(*) OVER () AS total_alerts
FROM alert_file_rows
WHERE newest
ORDER BY alert_no
