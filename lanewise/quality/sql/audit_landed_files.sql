WITH files AS (
    SELECT file_id, folder_date,
           bool_or(line_no = 1 AND line = 'date,time,route_code,duration,distance,temp,realfeel,humidity,rsi_flag,aqi')
               AS header_ok
    FROM landed_lines
    GROUP BY ALL
)
SELECT file_id, folder_date, header_ok, count(fields) AS data_rows,
       count(*) FILTER (len(fields) < 10) AS short_rows,
       count(*) FILTER (len(fields) > 10) AS long_rows,
       count(*) FILTER (fields[1] <> strftime(folder_date, '%Y-%m-%d')) AS misdated_rows,
       count(*) FILTER (fields[4] <> '' AND TRY_CAST(regexp_extract(fields[4], '^[+-]?[0-9]+$') AS INTEGER) IS NULL)
           AS lost_durations
FROM files LEFT JOIN landed_records USING (file_id, folder_date)
GROUP BY ALL
