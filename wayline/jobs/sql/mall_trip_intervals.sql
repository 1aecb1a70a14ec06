WITH pairs AS (
    SELECT feature_name AS shopping_name, x AS px, y AS py, e.*
    FROM layer_vertices JOIN scheduled_edges e ON layer = 'mall'),
near AS (SELECT DISTINCT shopping_name, trip_id FROM ($edge_distances) WHERE distance <= 200)
SELECT shopping_name, (floor(t_s / 7200)::INT * 2) % 24 AS range_start,
    printf('%02d:00–%02d:59', range_start, range_start + 1) AS interv, count(DISTINCT trip_id) AS trips_nearby
FROM near JOIN schedule_trips_build USING (trip_id) GROUP BY shopping_name, range_start
