SELECT strftime(day, '%Y-%m-%d') AS date, nullif(COLUMNS(* EXCLUDE (line_id, arrived_at, date, day)), '')
FROM dated_feed
WHERE day IS NOT NULL
