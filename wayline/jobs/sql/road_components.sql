WITH RECURSIVE ends AS (SELECT road_id, unnest([first_node, last_node]) AS node FROM road_ends),
joined AS MATERIALIZED (SELECT a.road_id, b.road_id AS other FROM ends a JOIN ends b USING (node)),
labelled(road_id, component_id) USING KEY (road_id) AS (
    SELECT road_id, road_id FROM road_ends
    UNION ALL
    SELECT other, min(l.component_id)
    FROM labelled l JOIN joined USING (road_id) JOIN recurring.labelled known ON known.road_id = other
    WHERE l.component_id < known.component_id GROUP BY other)
SELECT road_id, component_id, count(*) OVER w AS n_roads, sum(length_m) OVER w / 1000 AS component_km
FROM labelled JOIN road_ends USING (road_id) WINDOW w AS (PARTITION BY component_id)
