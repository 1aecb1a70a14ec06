WITH points AS (
    SELECT vehicle_id, trip_id, route_id, (fetch_time + INTERVAL 2 HOUR)::DATE AS run_date, epoch_us(fetch_time) AS t_us,
        x, y, dense_rank() OVER (ORDER BY vehicle_id, trip_id, route_id, run_date) AS run
    FROM match_prepare JOIN recorded_places USING (longitude, latitude) ANTI JOIN trips USING (trip_id)
    WHERE route_id IS NOT NULL),
runs AS (
    SELECT run, vehicle_id, trip_id, route_id, run_date, count(*) AS n_points, min(t_us) AS first_us, max(t_us) AS last_us
    FROM points GROUP BY ALL),
legs AS (
    SELECT *, lead(x, 1, x) OVER w AS x2, lead(y, 1, y) OVER w AS y2, lead(t_s, 1, t_s + 1) OVER w AS to_s
    FROM trip_instants WINDOW w AS (PARTITION BY trip_id ORDER BY instant_no)),
spans AS (
    SELECT trip_id AS scheduled_trip_id, service_date, route_short_name, start_s, end_s,
        epoch_us(service_date - INTERVAL 2 HOUR) AS midnight_us
    FROM (SELECT trip_id, route_id, service_id, min(t_s) AS start_s, max(t_s) AS end_s FROM legs GROUP BY ALL)
        JOIN routes USING (route_id) JOIN service_dates USING (service_id)),
asked AS (
    SELECT run, scheduled_trip_id, service_date, x, y, least(greatest((t_us - midnight_us) / 1e6, start_s), end_s) AS at_s
    FROM runs
        JOIN spans ON route_id = route_short_name
            AND round(start_s * 1e6) <= last_us - midnight_us AND round(end_s * 1e6) >= first_us - midnight_us
        JOIN points USING (run)),
means AS (
    SELECT run, scheduled_trip_id, service_date,
        avg(sqrt(pow(l.x + (at_s - t_s) / (to_s - t_s) * (x2 - l.x) - a.x, 2)
            + pow(l.y + (at_s - t_s) / (to_s - t_s) * (y2 - l.y) - a.y, 2))) AS mean_distance_m
    FROM asked a ASOF JOIN legs l ON scheduled_trip_id = l.trip_id AND at_s >= t_s GROUP BY ALL),
nearest AS (
    SELECT * FROM (SELECT * FROM means QUALIFY mean_distance_m <= min(mean_distance_m) OVER (PARTITION BY run) + 1e-6)
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY scheduled_trip_id, service_date) = 1)
SELECT * EXCLUDE (run, first_us, last_us) FROM runs LEFT JOIN nearest USING (run)
