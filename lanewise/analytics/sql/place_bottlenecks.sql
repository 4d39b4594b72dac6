WITH links AS (
    SELECT route_code, quantile_cont(duration, 0.95) / quantile_cont(duration, 0.1) AS planning_index
    FROM traffic
    WHERE duration > 0 AND regexp_full_match(route_code, '[^-]+-[^-]+')
    GROUP BY route_code
), ends AS (
    SELECT split_part(route_code, '-', 1) AS place, false AS inbound, planning_index FROM links
    UNION ALL
    SELECT split_part(route_code, '-', 2), true, planning_index FROM links
)
SELECT place, count(*) FILTER (inbound) AS routes_in, count(*) FILTER (NOT inbound) AS routes_out,
       avg(planning_index) FILTER (inbound) AS inbound_index,
       min(planning_index) FILTER (inbound) AS best_inbound_index,
       avg(planning_index) FILTER (NOT inbound) AS outbound_index
FROM ends
GROUP BY place
