SELECT *
FROM typed_feed
WHERE date = DATE '2024-01-15'
