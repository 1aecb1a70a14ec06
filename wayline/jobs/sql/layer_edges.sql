SELECT feature_id, layer, part, ring, vertex_no, x AS x1, y AS y1, lead(x) OVER w AS x2, lead(y) OVER w AS y2,
    longitude AS lon1, latitude AS lat1, lead(longitude) OVER w AS lon2, lead(latitude) OVER w AS lat2,
    sqrt(pow(x2 - x1, 2) + pow(y2 - y1, 2)) AS edge_m
FROM layer_vertices WINDOW w AS (PARTITION BY feature_id, part, ring ORDER BY vertex_no) QUALIFY x2 IS NOT NULL
