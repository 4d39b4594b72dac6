SELECT line_id, strftime(day, '%Y-%m-%d') AS iso_date
FROM dated_feed
