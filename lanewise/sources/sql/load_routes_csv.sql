SELECT nullif(COLUMNS(*), '')
FROM routes
