SELECT route_code, label_full AS route_name
FROM routes
