WITH driven AS (
    SELECT * FROM traffic WHERE date IS NOT NULL AND route_code IS NOT NULL AND distance > 0
), usual AS (
    SELECT route_code, distance AS usual_distance
    FROM driven
    GROUP BY route_code, distance
    QUALIFY row_number() OVER (PARTITION BY route_code ORDER BY count(*) DESC, distance) = 1
)
SELECT route_code, date, usual_distance, count(*) AS readings, count(*) FILTER (detour) AS detours,
       max(distance) FILTER (detour) AS max_distance,
       avg(duration) FILTER (detour AND duration > 0) AS avg_detour_duration
FROM (SELECT *, distance > 1.1 * usual_distance AS detour FROM driven JOIN usual USING (route_code))
GROUP BY ALL
HAVING detours > 0
