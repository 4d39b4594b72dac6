WITH headers AS (
    SELECT download_id, header,
           ['date', 'time', 'route_code', 'duration', 'distance', 'temp', 'realfeel', 'humidity', 'rsi_flag', 'aqi']
               AS declared
    FROM download_records
    WHERE record_no = 1
), positions AS (
    SELECT DISTINCT download_id, column_name,
           list_position(declared, column_name) AS expected_position,
           list_position(header, column_name) AS found_position
    FROM (SELECT *, unnest(header || declared) AS column_name FROM headers)
)
SELECT download_id, column_name,
       CASE WHEN found_position IS NULL THEN 'missing'
            WHEN expected_position IS NULL THEN 'extra'
            ELSE 'moved' END AS issue,
       expected_position, found_position
FROM positions
WHERE expected_position IS DISTINCT FROM found_position
