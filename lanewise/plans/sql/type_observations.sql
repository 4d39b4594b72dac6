SELECT typed.* EXCLUDE (arrived_at),
       nullif(concat_ws(',',
           CASE WHEN raw.date <> '' AND typed.date IS NULL THEN 'date' END,
           CASE WHEN raw.time <> '' AND typed.time IS NULL THEN 'time' END,
           CASE WHEN raw.duration <> '' AND typed.duration IS NULL THEN 'duration' END,
           CASE WHEN raw.distance <> '' AND typed.distance IS NULL THEN 'distance' END,
           CASE WHEN raw.temp <> '' AND typed.temp IS NULL THEN 'temp' END,
           CASE WHEN raw.realfeel <> '' AND typed.realfeel IS NULL THEN 'realfeel' END,
           CASE WHEN raw.humidity <> '' AND typed.humidity IS NULL THEN 'humidity' END,
           CASE WHEN raw.aqi <> '' AND typed.aqi IS NULL THEN 'aqi' END), '') AS bad_fields
FROM typed_feed AS typed JOIN traffic_feed AS raw USING (line_id)
