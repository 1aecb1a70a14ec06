WITH loads AS (
    SELECT vehicle_id, trip_id, route_id, longitude, latitude, fetch_time AS seen, 'positions' AS source
    FROM utc_positions
    UNION ALL SELECT vehicle_id, trip_id, route_id, longitude, latitude, fetch_time, 'polls' FROM poll_positions
    UNION ALL SELECT vehicle_id, trip_id, route_id, longitude, latitude, position_time, 'feed' FROM feed_convert)
SELECT seen::DATE AS position_date, vehicle_id, trip_id, route_id, longitude, latitude, min(seen) AS first_seen,
    arg_min(source, (seen, source)) AS origin
FROM loads WHERE seen IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL GROUP BY ALL
