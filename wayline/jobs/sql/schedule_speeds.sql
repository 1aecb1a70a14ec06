SELECT route_id, stop1_sequence, stop2_sequence, min(trip_id) AS path_trip_id, arg_min(length_m, trip_id) AS length_m,
    count(*) AS n_segments, avg(speed) AS speed_kmh
FROM segment_paths WHERE duration_s != 0 GROUP BY route_id, stop1_sequence, stop2_sequence, path
