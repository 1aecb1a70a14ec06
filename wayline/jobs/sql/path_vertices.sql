-- The vertices of every path that is cut from a shape between two fractions.
WITH paths AS (SELECT DISTINCT shape_id, perc1, perc2 FROM stop_pairs WHERE NOT bad),
ends AS (SELECT DISTINCT *, unnest([perc1, perc2]) AS fraction FROM paths),
places AS (
    SELECT ends.*, x1 + (fraction - f1) / (f2 - f1) * (x2 - x1) AS x, y1 + (fraction - f1) / (f2 - f1) * (y2 - y1) AS y
    FROM ends JOIN shape_edges USING (shape_id) WHERE f1 <= fraction AND (fraction < f2 OR f2 = 1)
    UNION ALL
    SELECT paths.*, fraction, x, y
    FROM paths JOIN shape_vertices USING (shape_id) WHERE fraction > perc1 AND fraction < perc2),
steps AS (
    SELECT *, row_number() OVER w::INT AS point_sequence,
        coalesce(lag(x) OVER w, x) AS x0, coalesce(lag(y) OVER w, y) AS y0
    FROM places WINDOW w AS (PARTITION BY shape_id, perc1, perc2 ORDER BY fraction))
SELECT *,
    sum(sqrt(pow(x - x0, 2) + pow(y - y0, 2))) OVER (PARTITION BY shape_id, perc1, perc2 ORDER BY fraction) AS along_m
FROM steps
