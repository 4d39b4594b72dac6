-- The records of the accepted downloads, split into unquoted fields. Record 1 is the header.
SELECT *, first(fields) OVER (PARTITION BY download_id ORDER BY record_no) AS header
FROM (
    SELECT download_id, record_no,
           [CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM (
        SELECT download_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS record_no
        FROM (
            SELECT download_id,
                   [l FOR l IN regexp_split_to_array(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n')
                    IF l <> ''] AS lines
            FROM feed_downloads
            WHERE status < 400 AND NOT contains(coalesce(content_type, ''), 'text/html')
        )
    )
)
