WITH states AS (
    SELECT route_code, NULL::TIMESTAMP AS changed_at, false AS deleted, route_name FROM route_details
    UNION ALL
    SELECT route_code, changed_at, deleted, CASE WHEN NOT deleted THEN label_full END
    FROM route_edits
    WHERE route_code IS NOT NULL
    QUALIFY edit_id = max(edit_id) OVER (PARTITION BY route_code, changed_at)
), changes AS (
    SELECT * FROM states
    WINDOW timeline AS (PARTITION BY route_code ORDER BY changed_at NULLS FIRST)
    QUALIFY deleted IS DISTINCT FROM lag(deleted) OVER timeline
         OR route_name IS DISTINCT FROM lag(route_name) OVER timeline
)
SELECT route_code, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY route_code ORDER BY changed_at NULLS FIRST) AS valid_to, route_name
FROM changes
QUALIFY NOT deleted
