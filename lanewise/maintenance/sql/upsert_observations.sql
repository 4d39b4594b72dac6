WITH stored AS (
    SELECT date, strftime(time, '%H:%M:%S') AS time, route_code, duration, distance FROM traffic
), winners AS (
    SELECT date, time, route_code, duration, distance
    FROM typed_feed
    WHERE date IS NOT NULL AND time IS NOT NULL AND route_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY date, time, route_code ORDER BY arrived_at DESC, line_id DESC) = 1
)
SELECT *, 'kept' AS outcome FROM stored ANTI JOIN winners USING (date, time, route_code)
UNION ALL
SELECT *, 'updated' FROM winners SEMI JOIN stored USING (date, time, route_code)
UNION ALL
SELECT *, 'inserted' FROM winners ANTI JOIN stored USING (date, time, route_code)
