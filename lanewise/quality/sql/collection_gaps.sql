WITH moments AS (
    SELECT DISTINCT route_code, date + date_trunc('second', time)::TIME AS moment
    FROM traffic
    WHERE date IS NOT NULL AND time IS NOT NULL AND route_code IS NOT NULL
), gaps AS (
    SELECT route_code, lag(moment) OVER (PARTITION BY route_code ORDER BY moment) AS silent_from, moment AS silent_to,
           date_diff('second', silent_from, silent_to) AS gap_seconds
    FROM moments
)
SELECT *, median(gap_seconds::DOUBLE) OVER (PARTITION BY route_code) AS usual_seconds
FROM gaps
QUALIFY gap_seconds > 3600 AND gap_seconds > 3 * usual_seconds
