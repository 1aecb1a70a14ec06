-- The edges of the day's trajectories. Each trip's first has no length, so that a single point has one too.
SELECT trip_id, route_id, instant_no,
    coalesce(lag(x) OVER w, x) AS x1, coalesce(lag(y) OVER w, y) AS y1, x AS x2, y AS y2,
    lag(t_s) OVER w AS from_s, t_s
FROM schedule_trips_build WINDOW w AS (PARTITION BY trip_id ORDER BY instant_no)
