-- Each segment that starts before 24:00, once for every district that its path touches.
WITH edges AS (SELECT shape_id, perc1, perc2, x0 AS x1, y0 AS y1, x AS x2, y AS y2 FROM path_vertices),
borders AS (SELECT * FROM layer_edges WHERE layer = 'district'),
touched AS (
    SELECT DISTINCT shape_id, perc1, perc2, feature_id
    FROM edges JOIN ($line_pieces) USING (x1, y1, x2, y2) WHERE inside)
SELECT s.*, feature_id AS district_id, (stop1_arrival_s // 21600 * 6)::INT AS hour_from, feature_name AS district
FROM segment_paths s JOIN touched USING (shape_id, perc1, perc2) JOIN map_layers USING (feature_id)
WHERE stop1_arrival_s < 86400
