WITH fed AS (
    SELECT day AS batch_date, nullif(time, ''), nullif(route_code, ''), nullif(duration, '')
    FROM dated_feed
    WHERE day IS NOT NULL
), landed AS (
    SELECT folder_date AS batch_date, nullif(fields[2], ''), nullif(fields[3], ''), nullif(fields[4], '')
    FROM landed_records
), sorted AS (
    SELECT batch_date, 'both' AS side FROM (FROM fed INTERSECT ALL FROM landed)
    UNION ALL
    SELECT batch_date, 'feed' FROM (FROM fed EXCEPT ALL FROM landed)
    UNION ALL
    SELECT batch_date, 'files' FROM (FROM landed EXCEPT ALL FROM fed)
)
SELECT batch_date, count(*) FILTER (side = 'both') AS "matched",
       count(*) FILTER (side = 'feed') AS feed_only, count(*) FILTER (side = 'files') AS landed_only
FROM sorted
GROUP BY batch_date
