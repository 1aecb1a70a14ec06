-- The fraction of its request's line, in flat degrees, for every matched place and every vertex.
WITH steps AS (
    SELECT request_id, vertex_no, longitude AS x1, latitude AS y1,
        lead(longitude) OVER w AS x2, lead(latitude) OVER w AS y2,
        sqrt(pow(x2 - x1, 2) + pow(y2 - y1, 2)) AS step
    FROM matched_shapes WINDOW w AS (PARTITION BY request_id ORDER BY vertex_no) QUALIFY x2 IS NOT NULL),
edges AS (
    SELECT *, sum(step) OVER (PARTITION BY request_id ORDER BY vertex_no) - step AS before,
        sum(step) OVER (PARTITION BY request_id) AS total
    FROM steps),
pairs AS (
    SELECT * FROM (
        SELECT request_id, longitude AS px, latitude AS py FROM matched_points
        UNION SELECT request_id, longitude, latitude FROM matched_shapes
    ) JOIN edges USING (request_id))
SELECT request_id, px AS longitude, py AS latitude,
    arg_min(if(total = 0, 0, (before + share * step) / total), vertex_no) AS fraction
FROM (SELECT * FROM ($edge_distances) QUALIFY distance <= min(distance) OVER (PARTITION BY request_id, px, py) + 1e-12)
GROUP BY ALL
