SELECT trip_id, service_date, route_id, count(*)::INT AS n_instants, min(t_s) AS start_s, max(t_s) AS end_s,
    coalesce(sum(step), 0) AS length_m
FROM (
    SELECT *, sqrt(pow(x - lag(x) OVER w, 2) + pow(y - lag(y) OVER w, 2)) AS step
    FROM trip_instants WINDOW w AS (PARTITION BY trip_id ORDER BY instant_no)
) JOIN service_dates USING (service_id)
WHERE service_date IN ('2025-07-08', '2025-07-11') GROUP BY ALL
