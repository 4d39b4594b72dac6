WITH readings AS (
    SELECT *, date + date_trunc('second', time)::TIME AS moment FROM traffic LEFT JOIN route_details USING (route_code)
), spares AS (
    SELECT *, station IS NOT NULL AND moment IS NOT NULL AS placed,
           (max({'at': moment, 'value': temp}) FILTER (temp IS NOT NULL) OVER recent).value AS spare_temp,
           (max({'at': moment, 'value': humidity}) FILTER (humidity IS NOT NULL) OVER recent).value AS spare_humidity,
           (max({'at': moment, 'value': aqi}) FILTER (aqi IS NOT NULL) OVER recent).value AS spare_aqi
    FROM readings
    WINDOW recent AS (PARTITION BY station ORDER BY moment RANGE BETWEEN INTERVAL 3 HOUR PRECEDING AND CURRENT ROW)
), filled AS (
    SELECT date, strftime(time, '%H:%M:%S') AS time, route_code,
           coalesce(temp, CASE WHEN placed THEN spare_temp END) AS temp,
           coalesce(humidity, CASE WHEN placed THEN spare_humidity END) AS humidity,
           coalesce(aqi, CASE WHEN placed THEN spare_aqi END) AS aqi,
           list_count([spares.temp, spares.humidity, spares.aqi]) AS own_values
    FROM spares
)
SELECT * EXCLUDE (own_values), (list_count([temp, humidity, aqi]) - own_values)::INTEGER AS filled_values
FROM filled
