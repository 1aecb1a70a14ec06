-- The day's trajectories cut at the province's border.
WITH edges AS (SELECT * FROM scheduled_edges), borders AS (SELECT * FROM province_edges)
SELECT edges.*, coalesce(t1, 0) AS t1, coalesce(t2, 1) AS t2, coalesce(inside, false) AS inside,
    coalesce(metres, sqrt(pow(x2 - x1, 2) + pow(y2 - y1, 2))) AS metres
FROM edges LEFT JOIN ($line_pieces) USING (x1, y1, x2, y2)
