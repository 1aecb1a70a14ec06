SELECT feature_id AS road_id, oneway IS TRUE AS oneway, arg_min(srid || given::VARCHAR, vertex_no) AS first_node,
    arg_max(srid || given::VARCHAR, vertex_no) AS last_node, any_value(length_m) AS length_m
FROM layer_places JOIN (SELECT feature_id, sum(edge_m) AS length_m FROM layer_edges GROUP BY ALL) USING (feature_id)
WHERE layer = 'road' GROUP BY ALL
