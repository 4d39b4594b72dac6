WITH readings AS (
    SELECT route_code, date + date_trunc('second', time)::TIME AS taken_at, hour(time) AS hour,
           isodow(date) > 5 AS weekend, duration
    FROM traffic
    WHERE date IS NOT NULL AND time IS NOT NULL AND duration BETWEEN 1 AND 998
), usual AS (
    SELECT route_code, hour, weekend, median(duration::DOUBLE) AS usual
    FROM readings
    WHERE NOT EXISTS (
        FROM known_incidents AS logged
        WHERE logged.route_code = readings.route_code AND taken_at BETWEEN started_at AND ended_at
    )
    GROUP BY ALL
), compared AS (
    FROM readings LEFT JOIN usual USING (route_code, hour, weekend)
)
SELECT incident_id, logged.route_code, cause, count(duration) AS readings, max(duration) AS peak_duration,
       avg(duration - usual) AS avg_delay
FROM known_incidents AS logged
LEFT JOIN compared ON logged.route_code = compared.route_code AND taken_at BETWEEN started_at AND ended_at
GROUP BY ALL
