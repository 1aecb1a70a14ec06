SELECT * REPLACE (make_timestamp(epoch_us(fetch_time)) AS fetch_time) FROM vehicle_positions
