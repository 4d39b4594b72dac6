SELECT line_id, raw.time AS time_text, DATE '1970-01-01' + typed.time::TIME AS time
FROM traffic_feed AS raw JOIN typed_feed AS typed USING (line_id)
