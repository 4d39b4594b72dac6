WITH texts AS (
    SELECT date AS date_text, regexp_extract(trim(date, ' '), '^[^ T]*') AS spelled, count(*) AS feed_rows
    FROM traffic_feed
    GROUP BY ALL
), formats(name, pattern, iso) AS (
    VALUES ('yyyy-MM-dd', '([0-9]{4})-([0-9]{2})-([0-9]{2})', '\1-\2-\3'),
           ('yyyy/MM/dd', '([0-9]{4})/([0-9]{2})/([0-9]{2})', '\1-\2-\3'),
           ('dd/MM/yyyy', '([0-9]{2})/([0-9]{2})/([0-9]{4})', '\3-\2-\1'),
           ('yyyyMMdd', '([0-9]{4})([0-9]{2})([0-9]{2})', '\1-\2-\3')
)
SELECT date_text, name AS matched_format, regexp_replace(spelled, pattern, iso) AS iso_date, feed_rows
FROM texts LEFT JOIN formats
  ON regexp_full_match(spelled, pattern)
 AND TRY_CAST(regexp_replace(spelled, pattern, iso) AS DATE) >= DATE '0001-01-01'
