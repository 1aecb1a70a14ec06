WITH edges AS (
    SELECT trip_id, route_id, startdate, instant_no, x AS x1, y AS y1, lead(x) OVER w AS x2, lead(y) OVER w AS y2,
        t_s AS from_s, lead(t_s) OVER w AS to_s
    FROM realtime_trips_build
    WINDOW w AS (PARTITION BY trip_id, route_id, startdate ORDER BY instant_no) QUALIFY x2 IS NOT NULL),
borders AS (SELECT * FROM layer_edges WHERE layer = 'district'),
pairs AS (SELECT edges.*, feature_id, x AS px, y AS py FROM edges JOIN layer_vertices ON layer = 'mall'),
places AS (
    SELECT trip_id, route_id, startdate, feature_id, distance AS distance_m,
        round((from_s + share * (to_s - from_s)) * 1e6) / 1e6 AS approach_s,
        x1 + share * (x2 - x1) AS x, y1 + share * (y2 - y1) AS y
    FROM (
        SELECT * FROM ($edge_distances) WHERE distance <= 200
        QUALIFY distance <= min(distance) OVER (PARTITION BY trip_id, route_id, startdate, feature_id) + 1e-6)
    QUALIFY instant_no = min(instant_no) OVER (PARTITION BY trip_id, route_id, startdate, feature_id)),
reached AS (
    SELECT * EXCLUDE (x, y) FROM ($to_degrees)
    UNION ALL BY NAME
    SELECT trip_id, route_id, startdate, feature_id, sum(metres) AS inside_m
    FROM edges JOIN ($line_pieces) USING (x1, y1, x2, y2) WHERE inside AND metres > 0 GROUP BY ALL)
SELECT trip_id, route_id, startdate, feature_id, layer, feature_name, distance_m, approach_s, longitude, latitude,
    inside_m
FROM reached JOIN map_layers USING (feature_id)
