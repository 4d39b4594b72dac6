WITH cells AS (
    SELECT download_id, position::INTEGER AS position, header[position] AS column_name,
           CASE WHEN record_no > 1 THEN nullif(fields[position], '') END AS value
    FROM (SELECT *, generate_subscripts(header, 1) AS position FROM download_records)
)
SELECT download_id, position, column_name,
       CASE WHEN count(value) = 0 THEN 'empty'
            WHEN count(TRY_CAST(regexp_extract(value, '^[+-]?[0-9]+$') AS BIGINT)) = count(value) THEN 'integer'
            WHEN bool_and(regexp_full_match(value, '[+-]?[0-9]+(\.[0-9]+)?')) THEN 'number'
            WHEN count(TRY_CAST(regexp_extract(value, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE)) = count(value)
                 AND min(value) >= '0001' THEN 'date'
            WHEN bool_and(regexp_full_match(value, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')) THEN 'time'
            ELSE 'text' END AS inferred_type,
       count(value) AS filled_values
FROM cells
GROUP BY download_id, position, column_name
