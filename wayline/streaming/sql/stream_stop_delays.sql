SELECT trip_id, (fetch_time + to_seconds(14 * 3600 - arrival_s))::DATE AS service_date,
    stop_sequence, stop_id, vehicle_id,
    fetch_time AS actual_time,
    (epoch_us(fetch_time) - epoch_us(service_date) + (7200 - arrival_s) * 1000000::BIGINT) / 1e6 AS delay_s
FROM positions_projected p JOIN timed_calls USING (trip_id) JOIN placed_stops s USING (stop_id)
WHERE arrival_s IS NOT NULL AND sqrt(pow(p.x - s.x, 2) + pow(p.y - s.y, 2)) < 10
QUALIFY row_number() OVER (
    PARTITION BY trip_id, service_date, stop_sequence ORDER BY fetch_time, vehicle_id NULLS LAST) = 1
