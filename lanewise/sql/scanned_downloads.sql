-- Every download with its verdict and, if it is usable, its number of records and span of days.
WITH dates AS (
    SELECT download_id, record_no, list_contains(header, 'date') AS has_date,
           regexp_extract(fields[list_position(header, 'date')], '^ *([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS text,
           CASE WHEN text NOT LIKE '0000%' THEN TRY_CAST(text AS DATE) END AS day
    FROM download_records
), contents AS (
    SELECT download_id, has_date, count(*) - 1 AS records, min(day) AS first_day, max(day) AS last_day,
           list(DISTINCT day) AS days
    FROM dates
    GROUP BY ALL
)
SELECT download_id, url,
       CASE WHEN status >= 400 THEN 'http_error'
            WHEN contains(content_type, 'text/html') THEN 'html'
            WHEN has_date IS NULL THEN 'empty'
            WHEN NOT has_date THEN 'no_date_column'
            ELSE 'ok' END AS verdict,
       CASE WHEN has_date THEN records END AS records, first_day, last_day, days
FROM feed_downloads LEFT JOIN contents USING (download_id)
