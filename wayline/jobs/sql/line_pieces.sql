-- The `edges` (x1, y1, x2, y2) cut wherever they meet the `borders` of an area, each piece marked as inside or not.
SELECT * FROM (
    WITH boxes AS (
        SELECT feature_id, min(x1) AS west, max(x1) AS east, min(y1) AS south, max(y1) AS north
        FROM borders GROUP BY ALL),
    near AS (
        SELECT DISTINCT x1, y1, x2, y2, feature_id
        FROM edges JOIN boxes ON least(x1, x2) <= east AND greatest(x1, x2) >= west
            AND least(y1, y2) <= north AND greatest(y1, y2) >= south),
    meetings AS (
        SELECT e.*, (e.x2 - e.x1) * (b.y2 - b.y1) - (e.y2 - e.y1) * (b.x2 - b.x1) AS turn,
            ((b.x1 - e.x1) * (b.y2 - b.y1) - (b.y1 - e.y1) * (b.x2 - b.x1)) / turn AS t,
            ((b.x1 - e.x1) * (e.y2 - e.y1) - (b.y1 - e.y1) * (e.x2 - e.x1)) / turn AS u
        FROM near e JOIN borders b USING (feature_id)),
    cuts AS (
        SELECT x1, y1, x2, y2, feature_id, t FROM meetings WHERE turn != 0 AND t BETWEEN 0 AND 1 AND u BETWEEN 0 AND 1
        UNION SELECT *, unnest([0, 1]) FROM near),
    pieces AS (
        SELECT * EXCLUDE (t), t AS t1, lead(t) OVER (PARTITION BY x1, y1, x2, y2, feature_id ORDER BY t) AS t2,
            x1 + (t1 + t2) / 2 * (x2 - x1) AS mx, y1 + (t1 + t2) / 2 * (y2 - y1) AS my
        FROM cuts QUALIFY t2 IS NOT NULL)
    SELECT p.x1, p.y1, p.x2, p.y2, p.feature_id, t1, t2,
        (t2 - t1) * sqrt(pow(p.x2 - p.x1, 2) + pow(p.y2 - p.y1, 2)) AS metres,
        count(*) FILTER ((b.y1 > my) != (b.y2 > my) AND mx < b.x1 + (my - b.y1) / (b.y2 - b.y1) * (b.x2 - b.x1)) % 2 = 1
            AS inside
    FROM pieces p JOIN borders b USING (feature_id)
    GROUP BY p.x1, p.y1, p.x2, p.y2, p.feature_id, t1, t2)
