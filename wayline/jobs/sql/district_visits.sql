WITH edges AS (
    SELECT trip_id, route_id, startdate, instant_no, x AS x1, y AS y1, lead(x) OVER w AS x2, lead(y) OVER w AS y2,
        t_s AS from_s, lead(t_s) OVER w AS to_s
    FROM realtime_trips_build
    WINDOW w AS (PARTITION BY trip_id, route_id, startdate ORDER BY instant_no) QUALIFY x2 IS NOT NULL),
borders AS (SELECT * FROM layer_edges WHERE layer = 'district'),
inner_pieces AS (
    SELECT *, instant_no + t1 IS DISTINCT FROM lag(instant_no + t2) OVER w AS enters
    FROM edges JOIN ($line_pieces) USING (x1, y1, x2, y2) WHERE inside
    WINDOW w AS (PARTITION BY trip_id, route_id, startdate, feature_id ORDER BY instant_no, t1)),
counted AS (
    SELECT *, (count_if(enters) OVER w)::INT AS visit_no FROM inner_pieces
    WINDOW w AS (PARTITION BY trip_id, route_id, startdate, feature_id ORDER BY instant_no, t1))
SELECT trip_id, route_id, startdate, feature_id AS district_id, feature_name AS district_name, visit_no,
    min(from_s + t1 * (to_s - from_s)) AS entry_s, max(from_s + t2 * (to_s - from_s)) AS exit_s,
    sum(metres) AS length_m, 3.6 * length_m / (exit_s - entry_s) AS speed_kmh
FROM counted JOIN map_layers USING (feature_id)
GROUP BY trip_id, route_id, startdate, feature_id, feature_name, visit_no
