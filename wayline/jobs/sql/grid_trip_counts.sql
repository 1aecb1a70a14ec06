-- A piece meets a cell in its bounding box unless all four corners lie strictly on one side of it.
WITH pieces AS (
    SELECT trip_id, (x1 + t1 * (x2 - x1)) / 1000 AS xa, (y1 + t1 * (y2 - y1)) / 1000 AS ya,
        (x1 + t2 * (x2 - x1)) / 1000 AS xb, (y1 + t2 * (y2 - y1)) / 1000 AS yb
    FROM province_pieces WHERE inside),
boxed AS (
    SELECT *, unnest(generate_series(ceil(least(ya, yb))::INT - 1, floor(greatest(ya, yb))::INT)) AS cell_y
    FROM (
        SELECT *, unnest(generate_series(ceil(least(xa, xb))::INT - 1, floor(greatest(xa, xb))::INT)) AS cell_x
        FROM pieces)),
visits AS (
    SELECT * FROM boxed
    WHERE abs(list_sum(list_transform([[0, 0], [0, 1], [1, 0], [1, 1]],
        lambda c: sign((xb - xa) * (cell_y + c[2] - ya) - (yb - ya) * (cell_x + c[1] - xa))))) < 4)
SELECT g.cell_x, g.cell_y, count(DISTINCT trip_id) AS trips_count
FROM province_grid g LEFT JOIN visits USING (cell_x, cell_y) WHERE in_province GROUP BY ALL
