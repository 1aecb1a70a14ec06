WITH hops AS (
    SELECT trip_id, service_date, stop_sequence AS from_stop_sequence, lead(stop_sequence) OVER w AS to_stop_sequence,
        stop_id AS from_stop_id, lead(stop_id) OVER w AS to_stop_id, t_departure, lead(t_arrival) OVER w AS t_arrival
    FROM arrivals_departures WINDOW w AS (PARTITION BY trip_id, service_date ORDER BY stop_sequence))
SELECT trip_id, service_date, from_stop_sequence, to_stop_sequence, from_stop_id, a.stop_name AS from_stop_name,
    to_stop_id, b.stop_name AS to_stop_name, route_id, route_type, direction_id, t_departure, t_arrival
FROM hops JOIN trips USING (trip_id) LEFT JOIN routes USING (route_id)
    LEFT JOIN stops a ON a.stop_id = from_stop_id LEFT JOIN stops b ON b.stop_id = to_stop_id
WHERE to_stop_sequence IS NOT NULL
