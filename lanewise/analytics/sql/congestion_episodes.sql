WITH moments AS (
    SELECT route_code, date + date_trunc('second', time)::TIME AS moment, max(duration) AS value
    FROM traffic
    WHERE date IS NOT NULL AND time IS NOT NULL AND route_code IS NOT NULL AND duration > 0
    GROUP BY ALL
), judged AS (
    SELECT *, value >= 1.5 * median(value::DOUBLE) OVER (PARTITION BY route_code) AS congested FROM moments
), linked AS (
    SELECT *, lag(congested) OVER timeline AND moment <= lag(moment) OVER timeline + INTERVAL 2 HOUR AS continues
    FROM judged
    WINDOW timeline AS (PARTITION BY route_code ORDER BY moment)
), started AS (
    SELECT *, max(moment) FILTER (continues IS NOT TRUE) OVER (PARTITION BY route_code ORDER BY moment) AS started_at
    FROM linked
    WHERE congested
)
SELECT route_code, started_at, max(moment) AS ended_at, count(*) AS moments, max(value) AS peak_duration
FROM started
GROUP BY ALL
