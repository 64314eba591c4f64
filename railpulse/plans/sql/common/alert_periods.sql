SELECT kind, id, min(since) AS period_start, max(until) AS period_end,
       count(DISTINCT alert_id) AS alerts
FROM (SELECT *, count(*) FILTER (reach IS NULL OR since > reach)
                    OVER (PARTITION BY kind, id ORDER BY since) AS period
      FROM (SELECT *, max(until) OVER (PARTITION BY kind, id ORDER BY since
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
            FROM alert_items WHERE until > since))
GROUP BY kind, id, period
