SELECT time_bucket(INTERVAL 5 MINUTE, fetch_time) AS slot_start, count(DISTINCT fetch_time) AS n_polls,
    count(*) AS n_entities, count(v.position) AS n_with_position, count(DISTINCT v.vehicle.id) AS n_vehicles
FROM (SELECT make_timestamp(epoch_us(fetch_time)) AS fetch_time, vehicle AS v FROM feed_entities) GROUP BY ALL
