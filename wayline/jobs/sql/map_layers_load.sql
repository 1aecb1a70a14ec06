WITH rings AS (
    SELECT feature_id, sum(edge_m) AS length_m,
        if(layer = 'road', 0, abs(sum((x2 - x1) * (y1 + y2))) / if(ring = 1, 2, -2)) AS area_m2
    FROM layer_edges GROUP BY feature_id, layer, part, ring),
measures AS (SELECT feature_id, sum(length_m) AS length_m, sum(area_m2) AS area_m2 FROM rings GROUP BY ALL),
features AS (
    SELECT feature_id, geometry_type, count(*)::INT AS n_points, coalesce(length_m, 0) AS length_m,
        coalesce(area_m2, 0) AS area_m2, min(x) AS min_x, min(y) AS min_y, max(x) AS max_x, max(y) AS max_y
    FROM layer_vertices LEFT JOIN measures USING (feature_id) GROUP BY ALL)
SELECT feature_id, layer, feature_name, geometry_type IS NOT NULL AS usable, features.* EXCLUDE (feature_id)
FROM map_layers LEFT JOIN features USING (feature_id)
