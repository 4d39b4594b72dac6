WITH calendar AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM traffic
), counts AS (
    SELECT calendar.date, count(traffic.date) AS row_count FROM calendar LEFT JOIN traffic USING (date) GROUP BY ALL
)
SELECT date, row_count, avg(row_count) OVER (ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS usual_rows,
       CASE WHEN row_count = 0 THEN 'empty' WHEN row_count < usual_rows / 2 THEN 'thin' ELSE 'ok' END AS status
FROM counts
