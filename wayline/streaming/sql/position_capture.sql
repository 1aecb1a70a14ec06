SELECT capture_id, vehicle_id, trip_id, route_id, longitude, latitude, min(fetch_time) AS fetch_time
FROM poll_positions GROUP BY ALL
