SELECT * REPLACE (strftime(time, '%H:%M:%S') AS time)
FROM traffic
