SELECT date, count(*) AS readings, min(minutes) AS least_minutes, quantile_cont(minutes, 0.5) AS median_minutes,
       quantile_cont(minutes, 0.95) AS p95_minutes, quantile_cont(minutes, 0.99) AS p99_minutes,
       max(minutes) AS most_minutes
FROM (
    SELECT date, floor(date_diff('second', date + time::TIME, date_trunc('second', arrived_at)) / 60) AS minutes
    FROM typed_feed
    WHERE date IS NOT NULL AND time IS NOT NULL
)
GROUP BY date
