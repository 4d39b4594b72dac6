SELECT date, measure, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count,
       min(value)::DOUBLE AS min_value, max(value)::DOUBLE AS max_value, avg(value) AS avg_value
FROM traffic UNPIVOT INCLUDE NULLS (value FOR measure IN (duration, distance, temp, realfeel, humidity, aqi))
GROUP BY date, measure
