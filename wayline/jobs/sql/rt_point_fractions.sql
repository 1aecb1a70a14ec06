SELECT request_id, point_no, vehicle_id, trip_id, route_id, startdate, fetch_time, fraction
FROM matched_points JOIN line_fractions USING (request_id, longitude, latitude)
WHERE vehicle_id IS NOT NULL AND trip_id IS NOT NULL AND route_id IS NOT NULL
