WITH steps AS (
    SELECT *, coalesce(sqrt(pow(x - lag(x) OVER w, 2) + pow(y - lag(y) OVER w, 2)), 0) AS step
    FROM shape_places WINDOW w AS (PARTITION BY shape_id ORDER BY vertex_no))
SELECT *, along_m / max(along_m) OVER (PARTITION BY shape_id) AS fraction
FROM (SELECT shape_id, vertex_no, x, y, sum(step) OVER (PARTITION BY shape_id ORDER BY vertex_no) AS along_m FROM steps)
