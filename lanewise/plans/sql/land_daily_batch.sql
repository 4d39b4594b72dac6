SELECT '2024-01-15' AS date,
       nullif(fields[list_position(header, 'time')], '') AS time,
       nullif(fields[list_position(header, 'route_code')], '') AS route_code,
       nullif(fields[list_position(header, 'duration')], '') AS duration,
       nullif(fields[list_position(header, 'distance')], '') AS distance,
       nullif(fields[list_position(header, 'temp')], '') AS temp,
       nullif(fields[list_position(header, 'realfeel')], '') AS realfeel,
       nullif(fields[list_position(header, 'humidity')], '') AS humidity,
       nullif(fields[list_position(header, 'rsi_flag')], '') AS rsi_flag,
       nullif(fields[list_position(header, 'aqi')], '') AS aqi
FROM download_records
WHERE record_no > 1 AND starts_with(trim(fields[list_position(header, 'date')], ' '), '2024-01-15')
