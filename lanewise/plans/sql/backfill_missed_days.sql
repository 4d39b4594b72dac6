WITH days AS (
    SELECT batch_date::DATE AS batch_date,
           (SELECT count(*) FROM dated_feed WHERE day = batch_date) AS feed_rows,
           (SELECT count(*) FROM landed_records WHERE folder_date = batch_date) AS records,
           batch_date IN (SELECT folder_date FROM landed_lines) AS landed
    FROM generate_series(DATE '2024-01-08', DATE '2024-01-21', INTERVAL 1 DAY) AS offered(batch_date)
)
SELECT batch_date,
       CASE WHEN feed_rows = 0 THEN 'empty' WHEN landed THEN 'already_exists' ELSE 'written' END AS status,
       feed_rows,
       CASE WHEN landed THEN records ELSE feed_rows END AS landed_rows
FROM days
