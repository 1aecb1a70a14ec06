WITH pairs AS (
    SELECT f AS segment, -749498.6e0 AS px, -1051660.6e0 AS py, x0 AS x1, y0 AS y1, x AS x2, y AS y2
    FROM fast_bus_segments f JOIN segment_paths s ON s.trip_id = path_trip_id AND s.stop1_sequence = f.stop1_sequence
        JOIN path_vertices USING (shape_id, perc1, perc2))
SELECT segment.*, distance_m
FROM (SELECT segment, min(distance) AS distance_m FROM ($edge_distances) GROUP BY ALL) WHERE distance_m <= 10
