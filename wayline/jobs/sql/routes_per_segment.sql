WITH hops AS (
    SELECT DISTINCT route_id, direction_id, from_stop_sequence AS stop1_sequence, to_stop_sequence AS stop2_sequence,
        from_stop_id, to_stop_id
    FROM stop_connections WHERE service_date = '2025-07-08' AND route_type = '3')
SELECT from_stop_id, to_stop_id, min(trip_id) AS path_trip_id,
    arg_min(stop1_sequence, (trip_id, stop1_sequence)) AS path_sequence, from_stop_id || to_stop_id AS id,
    arg_min(length_m, (trip_id, stop1_sequence)) AS length_m, count(DISTINCT route_id) AS num_routes
FROM segment_paths JOIN (SELECT trip_id, direction_id FROM trips) USING (trip_id)
    JOIN hops USING (route_id, direction_id, stop1_sequence, stop2_sequence)
WHERE stop1_arrival_s BETWEEN 54000 AND 61200
GROUP BY from_stop_id, to_stop_id, path
