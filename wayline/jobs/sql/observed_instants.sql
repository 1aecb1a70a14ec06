-- The merged points of each trip, route and date, with the reason, if any, why they give no trajectory.
WITH merged AS (
    SELECT *, dense_rank() OVER (ORDER BY trip_id, route_id, startdate) AS line,
        count(DISTINCT vehicle_id) OVER (PARTITION BY trip_id, route_id, startdate)::INT AS n_vehicles
    FROM rt_valid_points
    QUALIFY row_number() OVER (
        PARTITION BY trip_id, route_id, startdate, t_s ORDER BY vehicle_id, longitude, latitude) = 1),
vertices AS (SELECT *, row_number() OVER (PARTITION BY line ORDER BY t_s)::INT AS vertex_no FROM merged)
SELECT *,
    CASE WHEN count(DISTINCT [round(longitude * 1e6), round(latitude * 1e6)]) OVER (PARTITION BY line) < 2
        THEN 'single_place'
        WHEN line IN ($tangled_lines) THEN 'not_simple' END AS reason
FROM vertices
