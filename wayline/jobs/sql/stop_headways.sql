SELECT service_date, stop_id, route_id, count(*) AS n_arrivals, min(t_arrival) AS first_arrival,
    max(t_arrival) AS last_arrival, min(gap)::INT AS min_gap_s, avg(gap) AS mean_gap_s, max(gap)::INT AS max_gap_s
FROM (
    SELECT *, epoch(t_arrival) - epoch(lag(t_arrival) OVER w) AS gap
    FROM arrivals_departures WHERE t_arrival IS NOT NULL
    WINDOW w AS (PARTITION BY service_date, stop_id, route_id ORDER BY t_arrival))
GROUP BY ALL
