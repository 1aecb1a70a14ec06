-- The segments of the trips without a bad pair, with a text that is equal for equal paths.
WITH paths AS (
    SELECT shape_id, perc1, perc2, max(along_m) AS length_m, nullif(count(*), 1)::INT AS n_points,
        list([round(x * 100), round(y * 100)] ORDER BY point_sequence)::VARCHAR AS path
    FROM path_vertices GROUP BY ALL)
SELECT * EXCLUDE (bad), stop2_arrival_s - stop1_arrival_s AS duration_s, 3.6 * length_m / nullif(duration_s, 0) AS speed
FROM stop_pairs JOIN paths USING (shape_id, perc1, perc2)
WHERE trip_id NOT IN (SELECT trip_id FROM stop_pairs WHERE bad)
