SELECT line_id, arrived_at::DATE AS arrival_date
FROM traffic_feed
