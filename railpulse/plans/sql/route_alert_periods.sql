SELECT id AS route_id, period_start, period_end, alerts FROM alert_periods WHERE kind = 'route'
