WITH plain AS (
    SELECT route_code,
           nullif(translate(trim(route_code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '')
               AS plain_code
    FROM (SELECT route_code FROM traffic UNION SELECT route_code FROM routes)
), spellings AS (
    SELECT plain_code, min(route_code) AS listed_code
    FROM routes JOIN plain USING (route_code)
    GROUP BY plain_code
    HAVING count(DISTINCT route_code) = 1
), distances AS (
    SELECT plain_code, quantile_disc(distance, 0.5)::DECIMAL(18, 2) AS usual_distance
    FROM traffic JOIN plain USING (route_code)
    WHERE distance > 0
    GROUP BY plain_code
), judged AS (
    SELECT *,
           listed_code <> route_code AS misspelled,
           duration <= 0 OR duration = 999 AS placeholder,
           distance BETWEEN 500 * usual_distance AND 2000 * usual_distance AS in_metres
    FROM traffic
    LEFT JOIN plain USING (route_code)
    LEFT JOIN spellings USING (plain_code)
    LEFT JOIN distances USING (plain_code)
)
SELECT date, strftime(time, '%H:%M:%S') AS time,
       coalesce(listed_code, route_code) AS route_code,
       CASE WHEN NOT placeholder THEN duration END AS duration,
       CASE WHEN in_metres THEN round(distance * 0.001, 2) ELSE distance END::DECIMAL(10, 2) AS distance,
       nullif(concat_ws(',',
           CASE WHEN misspelled THEN 'route_code' END,
           CASE WHEN placeholder THEN 'duration' END,
           CASE WHEN in_metres THEN 'distance' END), '') AS repairs
FROM judged
