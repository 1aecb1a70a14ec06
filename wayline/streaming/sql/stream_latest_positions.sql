SELECT * FROM utc_positions
WHERE vehicle_id IS NOT NULL AND longitude BETWEEN 12 AND 23 AND latitude BETWEEN 47 AND 52
QUALIFY row_number() OVER (
    PARTITION BY vehicle_id ORDER BY fetch_time DESC, longitude, latitude, trip_id NULLS LAST, route_id NULLS LAST) = 1
