SELECT * EXCLUDE (day)
FROM dated_feed
WHERE day = DATE '2024-01-15'
