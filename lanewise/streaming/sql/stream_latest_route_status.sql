SELECT route_code, date + time::TIME AS observed_at, duration, line_id,
       count(*) OVER (PARTITION BY route_code) AS readings
FROM typed_feed
WHERE route_code IS NOT NULL AND date IS NOT NULL AND time IS NOT NULL AND duration > 0
QUALIFY row_number() OVER (PARTITION BY route_code ORDER BY observed_at DESC, arrived_at DESC, line_id DESC) = 1
