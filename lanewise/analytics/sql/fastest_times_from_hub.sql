WITH RECURSIVE roads AS (
    SELECT route_code, split_part(route_code, '-', 1) AS origin, split_part(route_code, '-', 2) AS destination,
           quantile_disc(duration, 0.5) AS cost, count(*) AS readings
    FROM traffic
    WHERE duration > 0 AND regexp_full_match(route_code, '[^-]+-[^-]+')
    GROUP BY route_code
), best(place, minutes, links) USING KEY (place) AS (
    (SELECT origin, 0::BIGINT, 0 FROM roads ORDER BY readings DESC, route_code LIMIT 1)
    UNION ALL
    (SELECT DISTINCT ON (destination) destination, best.minutes + cost AS total, best.links + 1 AS steps
     FROM best JOIN roads ON origin = best.place LEFT JOIN recurring.best AS known ON known.place = destination
     WHERE known.place IS NULL OR (total, steps) < (known.minutes, known.links)
     ORDER BY total, steps)
)
SELECT * FROM best
