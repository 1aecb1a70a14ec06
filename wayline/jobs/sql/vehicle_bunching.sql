WITH reports AS (
    SELECT p.vehicle_id, p.trip_id, t.route_id, t.direction_id, p.fetch_time, p.x, p.y
    FROM positions_projected p JOIN trips t USING (trip_id)
    WHERE p.vehicle_id IS NOT NULL AND p.x IS NOT NULL AND t.direction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY p.vehicle_id, p.trip_id, p.fetch_time ORDER BY longitude, latitude) = 1),
judged AS (
    SELECT *, EXISTS (
        SELECT 1 FROM reports o
        WHERE o.fetch_time = r.fetch_time AND o.route_id = r.route_id AND o.direction_id = r.direction_id
            AND o.vehicle_id != r.vehicle_id AND o.trip_id != r.trip_id
            AND sqrt(pow(o.x - r.x, 2) + pow(o.y - r.y, 2)) <= 200) AS bunched
    FROM reports r)
SELECT route_id, direction_id, date_trunc('hour', fetch_time) AS hour_start, count(*) AS n_reports,
    count(*) FILTER (bunched) AS n_bunched, n_bunched / n_reports AS bunched_share
FROM judged GROUP BY 1, 2, 3
