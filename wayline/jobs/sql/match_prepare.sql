-- A way of 2000 m over the ellipsoid has a chord that is 8.2 micrometres shorter.
WITH RECURSIVE solid AS (
    SELECT track, k, 6378137 / sqrt(1 - 6.694379990141317e-3 * pow(sin(radians(latitude)), 2)) AS nu,
        [nu * cos(radians(latitude)) * cos(radians(longitude)), nu * cos(radians(latitude)) * sin(radians(longitude)),
            nu * (1 - 6.694379990141317e-3) * sin(radians(latitude))] AS place
    FROM track_points),
walk(track, k, kept, anchor) AS (
    SELECT track, k, true, place FROM solid WHERE k = 1
    UNION ALL
    SELECT s.track, s.k, list_distance(anchor, place) < 2000 - 8.2e-6 AS near, if(near, place, anchor)
    FROM walk JOIN solid s ON s.track = walk.track AND s.k = walk.k + 1)
SELECT vehicle_id, trip_id, route_id, row_number() OVER (PARTITION BY track ORDER BY k)::INT AS point_no, fetch_time,
    longitude, latitude
FROM track_points JOIN walk USING (track, k) WHERE kept
