-- The lines of `vertices` (line, vertex_no, longitude, latitude) that are not simple, from all pairs of their edges.
SELECT DISTINCT line
FROM (
    WITH whole AS (
        SELECT line, vertex_no, round(longitude * 1e6)::BIGINT AS x1, round(latitude * 1e6)::BIGINT AS y1
        FROM vertices),
    steps AS (
        SELECT *, lead(x1) OVER w AS x2, lead(y1) OVER w AS y2
        FROM whole WINDOW w AS (PARTITION BY line ORDER BY vertex_no) QUALIFY x1 != x2 OR y1 != y2),
    edges AS (
        SELECT *, x2 - x1 AS dx, y2 - y1 AS dy, row_number() OVER (PARTITION BY line ORDER BY vertex_no) AS k,
            count(*) OVER (PARTITION BY line) AS n
        FROM steps)
    SELECT a.line
    FROM edges a JOIN edges b ON a.line = b.line AND a.k < b.k
    WHERE CASE WHEN b.k = a.k + 1 OR (a.k = 1 AND b.k = b.n AND a.x1 = b.x2 AND a.y1 = b.y2)
        THEN a.dx * b.dy = a.dy * b.dx AND a.dx * b.dx + a.dy * b.dy < 0
        ELSE least(a.x1, a.x2) <= greatest(b.x1, b.x2) AND least(b.x1, b.x2) <= greatest(a.x1, a.x2)
            AND least(a.y1, a.y2) <= greatest(b.y1, b.y2) AND least(b.y1, b.y2) <= greatest(a.y1, a.y2)
            AND sign(a.dx * (b.y1 - a.y1) - a.dy * (b.x1 - a.x1))
                * sign(a.dx * (b.y2 - a.y1) - a.dy * (b.x2 - a.x1)) <= 0
            AND sign(b.dx * (a.y1 - b.y1) - b.dy * (a.x1 - b.x1))
                * sign(b.dx * (a.y2 - b.y1) - b.dy * (a.x2 - b.x1)) <= 0
        END)
