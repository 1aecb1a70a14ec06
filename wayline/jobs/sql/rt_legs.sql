SELECT request_id, startdate, row_number() OVER w::INT AS leg_no, vehicle_id, trip_id, route_id,
    fetch_time AS start_time,
    lead(fetch_time) OVER w AS end_time, fraction AS start_frac, lead(fraction) OVER w AS end_frac
FROM rt_point_fractions WINDOW w AS (PARTITION BY request_id, startdate ORDER BY fetch_time, point_no)
QUALIFY end_time IS NOT NULL
