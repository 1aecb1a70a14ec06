WITH RECURSIVE arcs AS (
    SELECT first_node AS source, last_node AS target, length_m FROM road_ends
    UNION ALL SELECT last_node, first_node, length_m FROM road_ends WHERE NOT oneway),
drives(source, target, metres) USING KEY (source, target) AS (
    SELECT DISTINCT node, node, 0e0 FROM (SELECT unnest([first_node, last_node]) AS node FROM road_ends)
    UNION ALL
    SELECT d.source, a.target, min(d.metres + a.length_m)
    FROM drives d JOIN arcs a ON a.source = d.target
        LEFT JOIN recurring.drives known ON known.source = d.source AND known.target = a.target
    WHERE d.metres + a.length_m < coalesce(known.metres, 2001) GROUP BY d.source, a.target),
nearest AS (
    SELECT * FROM (
        SELECT * FROM road_places
        QUALIFY distance_m <= min(distance_m) OVER (PARTITION BY longitude, latitude) + 1e-6)
    QUALIFY road_id = min(road_id) OVER (PARTITION BY longitude, latitude)),
snapped AS (
    SELECT [vehicle_id, trip_id, route_id] AS track, *
    FROM match_prepare JOIN nearest USING (longitude, latitude) JOIN road_ends USING (road_id)),
legs AS (
    SELECT a.vehicle_id, a.trip_id, a.route_id, a.point_no, a.road_id AS from_road_id, b.road_id AS to_road_id,
        sqrt(pow(a.x - b.x, 2) + pow(a.y - b.y, 2)) AS straight_m,
        CASE WHEN a.road_id = b.road_id AND (NOT a.oneway OR b.along_m >= a.along_m) THEN abs(b.along_m - a.along_m) END
            AS direct_m,
        unnest([a.first_node, a.first_node, a.last_node, a.last_node]) AS source,
        unnest([b.first_node, b.last_node, b.first_node, b.last_node]) AS target,
        unnest(list_transform([0, 0, 1, 1], lambda i:
            if(i = 1, a.length_m - a.along_m, if(a.oneway AND NOT a.at_first, NULL, a.along_m)))) AS leaving_m,
        unnest(list_transform([0, 1, 0, 1], lambda i:
            if(i = 0, b.along_m, if(b.oneway AND NOT b.at_last, NULL, b.length_m - b.along_m)))) AS entering_m
    FROM snapped a JOIN snapped b ON a.track IS NOT DISTINCT FROM b.track AND b.point_no = a.point_no + 1)
SELECT vehicle_id, trip_id, route_id, point_no, from_road_id, to_road_id, straight_m,
    min(total_m) FILTER (total_m <= 2000) AS road_m
FROM (
    SELECT *, least(direct_m, leaving_m + metres + entering_m) AS total_m
    FROM legs LEFT JOIN drives USING (source, target))
GROUP BY ALL
