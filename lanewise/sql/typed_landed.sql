-- The landed records bound by position and typed; what does not parse or fit is null.
SELECT CASE WHEN regexp_matches(fields[1], '^ *[0-9]{4}-[0-9]{2}-[0-9]{2}') AND NOT regexp_matches(fields[1], '^ *0000')
            THEN TRY_CAST(left(trim(fields[1], ' '), 10) AS DATE) END AS date,
       CASE WHEN regexp_full_match(fields[2], '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN fields[2] END AS time,
       nullif(fields[3], '') AS route_code,
       TRY_CAST(regexp_extract(fields[4], '^[+-]?[0-9]+$') AS INTEGER) AS duration,
       TRY_CAST(regexp_extract(fields[5], '^[+-]?[0-9]+(\.[0-9]+)?$') AS DECIMAL(10, 2)) AS distance,
       TRY_CAST(regexp_extract(fields[6], '^[+-]?[0-9]+(\.[0-9]+)?$') AS DECIMAL(5, 2)) AS temp,
       TRY_CAST(regexp_extract(fields[7], '^[+-]?[0-9]+(\.[0-9]+)?$') AS DECIMAL(5, 2)) AS realfeel,
       TRY_CAST(regexp_extract(fields[8], '^[+-]?[0-9]+(\.[0-9]+)?$') AS DECIMAL(5, 2)) AS humidity,
       nullif(fields[9], '') AS rsi_flag,
       TRY_CAST(regexp_extract(fields[10], '^[+-]?[0-9]+(\.[0-9]+)?$') AS DECIMAL(8, 2)) AS aqi
FROM landed_records
