SELECT v.vehicle.id AS vehicle_id, v.trip.trip_id, v.trip.route_id, v.position.latitude, v.position.longitude,
    v.position.bearing, v.current_stop_sequence, v.trip.start_date, v.trip.start_time,
    make_timestamp(try_cast(regexp_extract(v.timestamp, '^[0-9]{1,10}\z') AS BIGINT) * 1000000) AS position_time
FROM (SELECT vehicle AS v FROM feed_entities) WHERE v IS NOT NULL AND v.current_stop_sequence IS NULL
