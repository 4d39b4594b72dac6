-- The feed with the real date, if any, that each row's date text starts with.
SELECT *,
       CASE WHEN regexp_matches(date, '^ *[0-9]{4}-[0-9]{2}-[0-9]{2}') AND NOT regexp_matches(date, '^ *0000')
            THEN TRY_CAST(left(trim(date, ' '), 10) AS DATE) END AS day
FROM traffic_feed
