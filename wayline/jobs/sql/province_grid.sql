-- A cell's area is the integral, along the border, of the width of the cell that lies to the west.
WITH cells AS (
    SELECT cell_x::INT AS cell_x, unnest(ys)::INT AS cell_y
    FROM (
        SELECT unnest(generate_series(floor(min(x1) / 1000)::INT, floor(max(x1) / 1000)::INT)) AS cell_x,
            generate_series(floor(min(y1) / 1000)::INT, floor(max(y1) / 1000)::INT) AS ys
        FROM province_edges)),
signed AS (
    SELECT *, sign(sum((y2 - y1) * (x1 + x2)) OVER (PARTITION BY part, ring)) * if(ring = 1, 1, -1) AS sense
    FROM province_edges),
strips AS (
    SELECT cell_x, cell_y, sense,
        least(greatest(y1, 1000 * cell_y), 1000 * cell_y + 1000) AS ya,
        least(greatest(y2, 1000 * cell_y), 1000 * cell_y + 1000) AS yb,
        if(y1 = y2, x1, x1 + (ya - y1) / (y2 - y1) * (x2 - x1)) - 1000 * cell_x AS xa,
        if(y1 = y2, x2, x1 + (yb - y1) / (y2 - y1) * (x2 - x1)) - 1000 * cell_x AS xb
    FROM cells JOIN signed ON least(y1, y2) <= 1000 * cell_y + 1000 AND greatest(y1, y2) >= 1000 * cell_y),
widths AS (
    SELECT *, least(greatest(xa, 0), 1000) AS ca, least(greatest(xb, 0), 1000) AS cb,
        if(ca = cb, ca, ((cb * cb - ca * ca) / 2 + 1000 * (greatest(xb, 1000) - greatest(xa, 1000))) / (xb - xa))
            AS width
    FROM strips)
SELECT cell_x, cell_y,
    coalesce(bool_or(least(xa, xb) <= 1000 AND greatest(xa, xb) >= 0) OR sum(sense * width * (yb - ya)) > 1, false)
        AS in_province,
    if(in_province, sum(sense * width * (yb - ya)), 0) AS area_m2
FROM cells LEFT JOIN widths USING (cell_x, cell_y) GROUP BY cell_x, cell_y
