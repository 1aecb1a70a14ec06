WITH legs AS (
    SELECT *, lead(x, 1, x) OVER w AS x2, lead(y, 1, y) OVER w AS y2, lead(t_s, 1, t_s + 1) OVER w AS to_s
    FROM trip_instants JOIN service_dates USING (service_id) WHERE service_date = '2025-07-11'
    WINDOW w AS (PARTITION BY trip_id ORDER BY instant_no)),
planned AS (
    SELECT trip_id, min(t_s) AS start_s, max(t_s) AS end_s, sum(sqrt(pow(x2 - x, 2) + pow(y2 - y, 2))) AS planned_m
    FROM legs GROUP BY ALL),
seen AS (
    SELECT *, least(greatest(t_s, start_s), end_s) AS at_s,
        sqrt(pow(x - lag(x) OVER w, 2) + pow(y - lag(y) OVER w, 2)) AS step_m
    FROM realtime_trips_build JOIN planned USING (trip_id) WHERE startdate = '2025-07-11'
    WINDOW w AS (PARTITION BY trip_id, route_id ORDER BY instant_no)),
gaps AS (
    SELECT s.*, (at_s - l.t_s) / (to_s - l.t_s) AS share,
        sqrt(pow(l.x + share * (x2 - l.x) - s.x, 2) + pow(l.y + share * (y2 - l.y) - s.y, 2)) AS gap_m
    FROM seen s ASOF JOIN legs l ON s.trip_id = l.trip_id AND at_s >= l.t_s)
SELECT trip_id, route_id, min(t_s - start_s) AS start_delay_s, max(t_s - end_s) AS end_delay_s,
    sum(step_m) AS observed_m, max(planned_m) AS planned_m, avg(gap_m) AS mean_gap_m, max(gap_m) AS max_gap_m
FROM gaps GROUP BY trip_id, route_id
