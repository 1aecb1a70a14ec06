WITH entries AS (
    SELECT request_id, startdate, longitude, latitude, epoch_us(fetch_time) AS t_us
    FROM matched_points SEMI JOIN rt_point_fractions USING (request_id)
    UNION ALL
    SELECT request_id, days.startdate, longitude, latitude,
        epoch_us(v.startdate) - 7200000000 + round(t_s * 1e6)::BIGINT
    FROM rt_vertex_times v
        JOIN (SELECT DISTINCT request_id, startdate FROM rt_point_fractions) days USING (request_id)),
kept AS (
    SELECT *, [round(longitude * 1e6), round(latitude * 1e6)] AS place
    FROM entries WINDOW w AS (PARTITION BY request_id, startdate ORDER BY t_us, longitude, latitude)
    QUALIFY coalesce(t_us > lag(t_us) OVER w AND place != lag(place) OVER w, true))
SELECT request_id, startdate, row_number() OVER (PARTITION BY request_id, startdate ORDER BY t_us)::INT AS point_no,
    vehicle_id, trip_id, route_id, longitude, latitude, (t_us - epoch_us(startdate) + 7200000000) / 1e6 AS t_s
FROM kept JOIN reply_outcomes USING (request_id)
