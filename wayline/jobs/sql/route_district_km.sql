WITH edges AS (SELECT * FROM scheduled_edges), borders AS (SELECT * FROM layer_edges WHERE layer = 'district')
SELECT route_id, feature_id AS district_id, feature_name AS district, count(DISTINCT trip_id) AS n_trips,
    sum(metres) / 1000 AS vehicle_km
FROM edges JOIN ($line_pieces) USING (x1, y1, x2, y2) JOIN map_layers USING (feature_id)
WHERE inside AND metres > 0 GROUP BY ALL
