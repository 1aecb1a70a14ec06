SELECT capture_id, count(DISTINCT poll_id) AS n_polls, count(DISTINCT poll_id) FILTER (NOT good) AS n_failed_polls,
    count(feature_no) AS n_records,
    count(DISTINCT (longitude, latitude, route_id, trip_id, vehicle_id)) FILTER (feature_no > 0) AS n_unique_records,
    make_timestamp(epoch_us(min(c.fetch_time))) AS first_fetch,
    make_timestamp(epoch_us(max(c.fetch_time))) AS last_fetch
FROM checked_polls c LEFT JOIN poll_positions USING (capture_id, poll_id) GROUP BY capture_id
