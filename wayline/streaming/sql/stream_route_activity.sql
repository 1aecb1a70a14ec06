SELECT route_id, time_bucket(INTERVAL 5 MINUTE, fetch_time) AS window_start, count(*) AS n_positions,
    count(DISTINCT vehicle_id) AS n_vehicles, count(DISTINCT trip_id) AS n_trips
FROM (SELECT DISTINCT * FROM utc_positions) GROUP BY ALL
