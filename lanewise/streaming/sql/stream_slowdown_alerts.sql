WITH usual AS (
    SELECT route_code, hour(time) AS hour, median(duration::DOUBLE) AS usual_duration
    FROM traffic
    WHERE duration > 0
    GROUP BY ALL
), readings AS (
    -- The code is taken as it came, so an empty one is not null.
    SELECT line_id, raw.route_code, typed.date + typed.time::TIME AS observed_at, hour(observed_at) AS hour,
           typed.duration
    FROM typed_feed AS typed JOIN traffic_feed AS raw USING (line_id)
)
SELECT line_id, route_code, observed_at, duration, usual_duration
FROM readings JOIN usual USING (route_code, hour)
WHERE duration >= 1.5 * usual_duration
