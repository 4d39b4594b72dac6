WITH limits(column_name, max_allowed) AS (
    VALUES ('route_code', 100), ('label_full', 500), ('label_short', 200),
           ('map_link', 1000), ('accuweather_station', 500)
), checks AS (
    SELECT unnest(['routes', 'route_edits']) AS table_name, * FROM limits
    UNION ALL
    SELECT 'traffic', * FROM limits WHERE column_name = 'route_code'
), all_rows AS (
    SELECT 'traffic' AS table_name, route_code FROM traffic
    UNION ALL BY NAME SELECT 'routes' AS table_name, * FROM routes
    UNION ALL BY NAME SELECT 'route_edits' AS table_name, * EXCLUDE (edit_id, changed_at, deleted) FROM route_edits
), cells AS (
    FROM all_rows UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
)
SELECT table_name, column_name, max_allowed, max(length(value))::INTEGER AS longest,
       count(*) FILTER (length(value) > max_allowed) AS too_long
FROM checks LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
