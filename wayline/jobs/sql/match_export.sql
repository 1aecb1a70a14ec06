SELECT request_id, vehicle_id, trip_id, route_id, len(points)::INT AS n_points, outcome,
    if(outcome = 'TracepointNone', gap, NULL)::INT AS first_unmatched,
    (SELECT count(*) FROM matched_points p WHERE p.request_id = r.request_id)::INT AS n_positions,
    (SELECT count(*) FROM matched_shapes s WHERE s.request_id = r.request_id)::INT AS n_vertices
FROM reply_outcomes r
