SELECT trip_id, service_date, stop_sequence, stop_id, route_id, shape_id,
    service_date::TIMESTAMP + to_seconds(arrival_s - 7200) AS t_arrival,
    service_date::TIMESTAMP + to_seconds(departure_s - 7200) AS t_departure
FROM timed_calls JOIN trips USING (trip_id) JOIN service_dates USING (service_id)
