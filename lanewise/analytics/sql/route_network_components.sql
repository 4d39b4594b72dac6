WITH RECURSIVE links AS (
    SELECT DISTINCT split_part(route_code, '-', 1) AS origin, split_part(route_code, '-', 2) AS destination
    FROM routes
    WHERE regexp_full_match(route_code, '[^-]+-[^-]+')
), edges AS (
    SELECT origin, destination FROM links UNION SELECT destination, origin FROM links
), reach(place, reached) AS (
    SELECT origin, origin FROM edges
    UNION
    SELECT place, destination FROM reach JOIN edges ON reached = origin
)
SELECT place, min(reached) AS network, count(DISTINCT reached) AS network_places, count(origin) AS network_routes
FROM reach LEFT JOIN links ON reached = origin
GROUP BY place
