-- The feed with its declared types; what does not parse or fit is null.
SELECT line_id, arrived_at, day AS date,
       CASE WHEN regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN time END AS time,
       nullif(route_code, '') AS route_code,
       TRY_CAST(regexp_extract(duration, '^[+-]?[0-9]+$') AS INTEGER) AS duration,
       TRY_CAST(regexp_extract(distance, '^[+-]?[0-9]+(\.[0-9]+)?$') AS DECIMAL(10, 2)) AS distance,
       TRY_CAST(regexp_extract(temp, '^[+-]?[0-9]+(\.[0-9]+)?$') AS DECIMAL(5, 2)) AS temp,
       TRY_CAST(regexp_extract(realfeel, '^[+-]?[0-9]+(\.[0-9]+)?$') AS DECIMAL(5, 2)) AS realfeel,
       TRY_CAST(regexp_extract(humidity, '^[+-]?[0-9]+(\.[0-9]+)?$') AS DECIMAL(5, 2)) AS humidity,
       nullif(rsi_flag, '') AS rsi_flag,
       TRY_CAST(regexp_extract(aqi, '^[+-]?[0-9]+(\.[0-9]+)?$') AS DECIMAL(8, 2)) AS aqi
FROM dated_feed
