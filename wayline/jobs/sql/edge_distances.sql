-- The rows of `pairs` (a point px, py and an edge x1, y1, x2, y2) with the nearest share of the edge and its distance.
SELECT *, sqrt(pow(px - x1 - share * (x2 - x1), 2) + pow(py - y1 - share * (y2 - y1), 2)) AS distance
FROM (
    SELECT *, CASE WHEN x1 = x2 AND y1 = y2 THEN 0 ELSE least(1, greatest(0,
        ((px - x1) * (x2 - x1) + (py - y1) * (y2 - y1)) / (pow(x2 - x1, 2) + pow(y2 - y1, 2)))) END AS share
    FROM pairs)
