SELECT vehicle_id, trip_id, route_id, min(fetch_time) AS fetch_time, longitude, latitude, count(*) AS n_records
FROM utc_positions GROUP BY ALL
