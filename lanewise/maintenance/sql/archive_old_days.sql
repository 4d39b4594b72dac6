SELECT CASE WHEN date < DATE '2023-12-11' THEN 'archive' ELSE 'live' END AS store,
       date, count(*) AS row_count, sum(duration)::BIGINT AS duration_sum
FROM traffic
GROUP BY ALL
