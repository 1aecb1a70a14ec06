SELECT trip_id, snapshot_s, route_id, x2 - back * (x2 - x1) AS x, y2 - back * (y2 - y1) AS y
FROM (
    SELECT *, if(snapshot_s = t_s, 0, (t_s - snapshot_s) / (t_s - from_s)) AS back
    FROM (
        SELECT *, (300 * unnest(generate_series(floor(coalesce(from_s, t_s) / 300)::INT, floor(t_s / 300)::INT)))::INT
            AS snapshot_s
        FROM scheduled_edges))
WHERE snapshot_s = t_s OR snapshot_s > from_s
