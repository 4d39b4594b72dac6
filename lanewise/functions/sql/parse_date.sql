SELECT line_id, date AS date_text, day AS date
FROM dated_feed
