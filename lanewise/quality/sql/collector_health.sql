SELECT url, fetched_at::DATE AS run_date, count(*) AS attempts, count(*) FILTER (verdict = 'ok') AS usable_answers,
       last(verdict ORDER BY fetched_at, download_id) AS last_verdict, max(last_day) AS last_day,
       CASE WHEN usable_answers = 0 THEN 'failed'
            WHEN count(*) FILTER (list_contains(days, fetched_at::DATE - 1)) = 0 THEN 'stale'
            WHEN count(*) FILTER (list_contains(days, fetched_at::DATE - 1)) > 1 THEN 'doubled'
            ELSE 'ok' END AS status
FROM scanned_downloads JOIN feed_downloads USING (download_id, url)
GROUP BY url, run_date
