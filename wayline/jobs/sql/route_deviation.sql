WITH pairs AS (
    SELECT m.*, x AS px, y AS py, e.*
    FROM match_prepare m JOIN recorded_places USING (longitude, latitude) JOIN trips USING (trip_id)
        JOIN shape_edges e USING (shape_id))
SELECT vehicle_id, trip_id, route_id, shape_id, count(*) AS n_points, count(*) FILTER (metres > 100) AS n_off_route,
    avg(metres) AS mean_offset_m, max(metres) AS max_offset_m, min(fetch_time) FILTER (metres > 100) AS first_off_time
FROM (
    SELECT vehicle_id, trip_id, route_id, shape_id, point_no, fetch_time, min(distance) AS metres
    FROM ($edge_distances) GROUP BY ALL)
GROUP BY ALL
