-- The landed lines other than headers and blanks, split into unquoted fields.
SELECT file_id, folder_date,
       [CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
        FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
FROM landed_lines
WHERE line_no <> 1 AND trim(line, ' ') <> ''
