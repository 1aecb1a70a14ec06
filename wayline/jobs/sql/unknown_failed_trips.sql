SELECT trip_id, vehicle_id, error_code, error_msg, longitude, latitude FROM failed_trips WHERE found IS NULL
