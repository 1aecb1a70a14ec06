SELECT f.*, route_type AS listed,
    coalesce(route_type, CASE WHEN vehicle_id LIKE 'train%' THEN '2' WHEN vehicle_id LIKE 'metro%' THEN '1' END)
        AS found
FROM failed_points f LEFT JOIN trips t USING (trip_id) LEFT JOIN routes r ON r.route_id = t.route_id
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY request_id, point_no) = 1
