SELECT line_id, arrived_at::DATE - 1 AS batch_date
FROM traffic_feed
