WITH bins AS (
    SELECT unnest(range(30))::INT AS bin_no, if(a = b, a - 0.5e0, a) AS lo, if(a = b, b + 0.5e0, b) AS hi
    FROM (SELECT min(num_routes) AS a, max(num_routes) AS b FROM routes_per_segment) WHERE a IS NOT NULL)
SELECT bin_no, lo + bin_no * (hi - lo) / 30 AS bin_start, lo + (bin_no + 1) * (hi - lo) / 30 AS bin_end,
    count(num_routes) AS segment_count
FROM bins LEFT JOIN routes_per_segment ON least(floor(30 * (num_routes - lo) / (hi - lo)), 29) = bin_no
GROUP BY ALL
