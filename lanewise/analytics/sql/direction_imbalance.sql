WITH medians AS (
    SELECT split_part(route_code, '-', 1) AS origin, split_part(route_code, '-', 2) AS destination,
           hour(time)::INTEGER AS hour_of_day, median(duration) AS minutes
    FROM traffic
    WHERE time IS NOT NULL AND duration > 0 AND regexp_full_match(route_code, '[^-]+-[^-]+')
    GROUP BY ALL
)
SELECT there.origin AS place_a, there.destination AS place_b, there.hour_of_day,
       there.minutes AS outward_minutes, back.minutes AS return_minutes, there.minutes / back.minutes AS outward_ratio
FROM medians AS there
JOIN medians AS back
  ON back.origin = there.destination AND back.destination = there.origin AND back.hour_of_day = there.hour_of_day
WHERE there.origin < there.destination
