SELECT *, '#' || md5(coalesce(trip_id, ''))[:6] AS colour,
    concat_ws(', ', vehicle_id, trip_id, strftime(fetch_time + INTERVAL 2 HOUR, '%H:%M:%S')) AS label
FROM utc_positions WHERE longitude BETWEEN 12 AND 23 AND latitude BETWEEN 47 AND 52
