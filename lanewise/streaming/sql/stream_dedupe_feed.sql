SELECT DISTINCT * EXCLUDE (line_id, arrived_at)
FROM traffic_feed
