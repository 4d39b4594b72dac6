WITH unknown AS (
    SELECT route_code AS unknown_code, count(*) AS readings,
           translate(trim(route_code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS a
    FROM traffic ANTI JOIN routes USING (route_code)
    GROUP BY route_code
), listed AS (
    SELECT DISTINCT route_code AS listed_code,
           translate(trim(route_code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS b
    FROM routes
), near AS (
    -- DuckDB measures the distance in bytes, of which a character has up to four.
    SELECT *, len([i FOR i IN range(1, least(length(a), length(b)) + 1) IF a[:i] = b[:i]]) AS common
    FROM unknown JOIN listed ON a <> '' AND b <> '' AND levenshtein(a, b) <= 4
)
SELECT unknown_code, listed_code, (a <> b)::INTEGER AS edits, readings
FROM near
WHERE a[common + 2:] = b[common + 2:] OR a[common + 1:] = b[common + 2:] OR a[common + 2:] = b[common + 1:]
