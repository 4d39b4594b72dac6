SELECT * EXCLUDE (line_id, arrived_at)
FROM typed_feed
WHERE date IS NOT NULL
