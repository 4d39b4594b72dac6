WITH series AS (
    SELECT route_code, date, median(duration::DOUBLE) AS value
    FROM traffic
    WHERE date IS NOT NULL AND route_code IS NOT NULL AND duration > 0
    GROUP BY ALL
), splits AS (
    SELECT route_code, date, count(*) OVER earlier AS n1, count(*) OVER later AS n2,
           sum(value) OVER earlier AS sum1, sum(value) OVER later AS sum2
    FROM series
    WINDOW earlier AS (PARTITION BY route_code ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           later AS (PARTITION BY route_code ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT route_code, (n1 + n2)::INTEGER AS days, date AS shift_date,
       sum1 / n1 AS level_before, sum2 / n2 AS level_after, level_after / level_before AS shift_ratio
FROM splits
WHERE n1 >= 7 AND n2 >= 7
-- The deviations within the parts are least where those between them are greatest.
QUALIFY row_number() OVER (PARTITION BY route_code ORDER BY pow(sum1 * n2 - sum2 * n1, 2) / (n1 * n2) DESC, date) = 1
