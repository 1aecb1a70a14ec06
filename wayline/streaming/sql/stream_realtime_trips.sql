SELECT trip_id, route_id, startdate, count(*)::INT AS n_instants,
    min(t_s) AS start_s, max(t_s) AS end_s, sum(step) AS length_m
FROM (
    SELECT *, sqrt(pow(x - lag(x) OVER w, 2) + pow(y - lag(y) OVER w, 2)) AS step
    FROM realtime_trips_build WINDOW w AS (PARTITION BY trip_id, route_id, startdate ORDER BY instant_no))
GROUP BY ALL
