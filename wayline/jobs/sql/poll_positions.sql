WITH features AS (
    SELECT poll_id, capture_id, fetch_time, unnest(list) AS f, generate_subscripts(list, 1)::INT AS feature_no
    FROM (SELECT *, json_extract(if(good, payload, NULL), '$.features[*]') AS list FROM checked_polls)),
typed AS (
    SELECT *, coalesce(json_type(f, '$.properties') = 'OBJECT'
        AND json_type(f, '$.geometry.coordinates[0]') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        AND json_type(f, '$.geometry.coordinates[1]') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), false) AS readable
    FROM features)
SELECT poll_id, feature_no, capture_id, make_timestamp(epoch_us(fetch_time)) AS fetch_time,
    try_cast(f ->> '$.geometry.coordinates[0]' AS DOUBLE) AS longitude,
    try_cast(f ->> '$.geometry.coordinates[1]' AS DOUBLE) AS latitude,
    f ->> '$.properties.gtfs_route_short_name' AS route_id, f ->> '$.properties.gtfs_trip_id' AS trip_id,
    f ->> '$.properties.vehicle_id' AS vehicle_id
FROM typed QUALIFY bool_and(readable) OVER (PARTITION BY poll_id ORDER BY feature_no)
