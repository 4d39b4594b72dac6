SELECT route_code, count(reading) AS readings, count(listing) AS listings, count(DISTINCT label_full) AS names,
       CASE WHEN route_code IS NULL THEN 'no_code' WHEN listings = 0 THEN 'unknown' WHEN listings > 1 THEN 'repeated'
            WHEN readings = 0 THEN 'unused' ELSE 'ok' END AS status,
       CASE WHEN status = 'repeated' THEN readings * (listings - 1) ELSE 0 END AS surplus_records
FROM (
    SELECT route_code, 1 AS reading FROM traffic
    UNION ALL BY NAME
    SELECT route_code, 1 AS listing, label_full FROM routes
)
GROUP BY route_code
