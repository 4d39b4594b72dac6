WITH hours AS (
    SELECT station, date, hour(time), min(temp) AS min_temp, max(temp) AS max_temp,
           avg(humidity) AS humidity, avg(aqi) AS aqi, max(aqi) AS max_aqi
    FROM traffic JOIN route_details USING (route_code)
    WHERE date IS NOT NULL AND time IS NOT NULL AND station IS NOT NULL
    GROUP BY ALL
)
SELECT station, date, count(min_temp)::INTEGER AS temp_hours, min(min_temp) AS min_temp, max(max_temp) AS max_temp,
       avg(humidity) AS avg_humidity, avg(aqi) AS avg_aqi, max(max_aqi) AS max_aqi
FROM hours
GROUP BY ALL
