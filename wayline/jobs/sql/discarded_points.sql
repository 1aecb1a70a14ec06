WITH kept AS (
    SELECT *, fetch_time = lag(fetch_time) OVER (PARTITION BY vehicle_id, trip_id, route_id ORDER BY point_no) AS clash
    FROM match_prepare)
SELECT p.vehicle_id, p.trip_id, p.route_id, count(*) AS n_rows,
    count(*) FILTER ((abs(p.longitude) <= 180 AND abs(p.latitude) <= 90) IS NOT TRUE) AS n_unplaced,
    count(point_no) - count(DISTINCT point_no) AS n_repeats, count(DISTINCT point_no) AS n_kept,
    count(*) FILTER (abs(p.longitude) <= 180 AND abs(p.latitude) <= 90 AND point_no IS NULL) AS n_discarded,
    count(DISTINCT point_no) FILTER (clash) AS n_inconsistent
FROM utc_positions p LEFT JOIN kept k
    ON p.fetch_time = k.fetch_time AND p.longitude = k.longitude AND p.latitude = k.latitude
    AND [p.vehicle_id, p.trip_id, p.route_id] IS NOT DISTINCT FROM [k.vehicle_id, k.trip_id, k.route_id]
GROUP BY ALL
