WITH anchors AS (
    SELECT trip_id, stop_sequence, arg_min(delay_s, route_id) AS delay_s
    FROM stop_delays WHERE delay_s IS NOT NULL GROUP BY ALL),
moved AS (
    SELECT c.*, a.stop_sequence IS NOT DISTINCT FROM c.stop_sequence AS observed,
        floor(arrival_s + 0.5 + CASE
            WHEN observed OR b.delay_s IS NULL THEN a.delay_s
            WHEN a.delay_s IS NULL THEN b.delay_s
            ELSE a.delay_s
                + (b.delay_s - a.delay_s) * (c.stop_sequence - a.stop_sequence) / (b.stop_sequence - a.stop_sequence)
            END)::INT AS own_s
    FROM (SELECT * FROM timed_calls SEMI JOIN placed_stops USING (stop_id)) c
        ASOF LEFT JOIN anchors a ON c.trip_id = a.trip_id AND c.stop_sequence >= a.stop_sequence
        ASOF LEFT JOIN anchors b ON c.trip_id = b.trip_id AND c.stop_sequence <= b.stop_sequence
    WHERE c.trip_id IN (SELECT trip_id FROM anchors JOIN trips USING (trip_id) JOIN routes USING (route_id)))
SELECT trip_id, stop_sequence, stop_id, observed,
    if(own_s IS NULL, NULL, printf('%02d:%02d:%02d', s // 3600, s // 60 % 60, s % 60)) AS arrival_time
FROM (
    SELECT *, least(greatest(max(own_s) OVER (PARTITION BY trip_id ORDER BY stop_sequence), 0), 359999) AS s FROM moved)
