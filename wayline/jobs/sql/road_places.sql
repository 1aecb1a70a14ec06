-- For each recorded place and road within 100 m, the road's nearest place and whether that is one of its ends.
WITH edges AS (
    SELECT *, sum(edge_m) OVER (PARTITION BY feature_id ORDER BY vertex_no) - edge_m AS before_m,
        vertex_no = max(vertex_no) OVER (PARTITION BY feature_id) AS is_last
    FROM layer_edges WHERE layer = 'road'),
strips AS (
    SELECT *,
        unnest(generate_series(floor(least(x1, x2) / 100)::INT - 1, floor(greatest(x1, x2) / 100)::INT + 1)) AS strip
    FROM edges),
pairs AS (
    SELECT longitude, latitude, x AS px, y AS py, strips.*
    FROM recorded_places JOIN strips
        ON strip = floor(x / 100) AND y BETWEEN least(y1, y2) - 101 AND greatest(y1, y2) + 101)
SELECT longitude, latitude, feature_id AS road_id, least_m AS distance_m, before_m + share * edge_m AS along_m,
    x1 + share * (x2 - x1) AS x, y1 + share * (y2 - y1) AS y,
    vertex_no = 1 AND share = 0 AS at_first, is_last AND share = 1 AS at_last
FROM (SELECT *, min(distance) OVER (PARTITION BY longitude, latitude, feature_id) AS least_m FROM ($edge_distances))
WHERE least_m <= 100 AND distance <= least_m + 1e-6
QUALIFY row_number() OVER (PARTITION BY longitude, latitude, feature_id ORDER BY vertex_no) = 1
