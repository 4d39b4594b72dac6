WITH traffic_counts AS (
    SELECT 'traffic' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM typed_landed
), route_counts AS (
    SELECT 'routes' AS table_name, count(*) AS row_count, count(nullif(COLUMNS(*), '')) FROM routes
)
SELECT table_name, column_name, row_count, filled_values
FROM traffic_counts UNPIVOT (filled_values FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
UNION ALL
SELECT table_name, column_name, row_count, filled_values
FROM route_counts UNPIVOT (filled_values FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
