-- Every trip's instants, whatever its dates.
SELECT trip_id, row_number() OVER (PARTITION BY trip_id ORDER BY t_us)::INT AS instant_no, route_id, service_id, x, y,
    t_us / 1e6 AS t_s
FROM (
    SELECT *, round(t_s * 1e6) AS t_us FROM trip_points WHERE t_s IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY trip_id, t_us ORDER BY stop1_sequence, point_sequence) = 1)
