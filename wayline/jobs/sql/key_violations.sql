WITH keyed(table_name, key, content) AS (
    SELECT 'routes', route_short_name, to_json(t) FROM routes t
    UNION ALL SELECT 'trips', trip_id, to_json(t) FROM trips t
    UNION ALL SELECT 'stop_times', trip_id || ' ' || stop_sequence, to_json(t) FROM stop_times t
    UNION ALL SELECT 'shapes', shape_id || ' ' || shape_pt_sequence, to_json(t) FROM shapes t
    UNION ALL SELECT 'vehicle_positions', vehicle_id || ' ' || epoch_us(fetch_time), to_json(t) FROM vehicle_positions t
    UNION ALL SELECT 'position_polls', poll_id::VARCHAR, to_json(t) FROM position_polls t
    UNION ALL SELECT 'matcher_replies', trip_id, to_json(t) FROM matcher_replies t)
SELECT table_name, sum(n)::BIGINT AS n_rows, coalesce(sum(n) FILTER (key IS NULL), 0)::BIGINT AS n_null_keys,
    count(key) AS n_keys, count(key) FILTER (n > 1) AS n_repeated_keys,
    count(key) FILTER (kinds > 1) AS n_conflicting_keys
FROM (SELECT table_name, key, count(*) AS n, count(DISTINCT content) AS kinds FROM keyed GROUP BY ALL)
GROUP BY ALL
