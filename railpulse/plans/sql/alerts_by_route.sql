SELECT route_id, count(*) AS alert_count FROM newest_mentions GROUP BY route_id
ORDER BY alert_count DESC, min([row_id, place])
