-- Every way from one stop to another on the day. A walk has no times.
SELECT from_stop_id, to_stop_id, epoch(t_departure - TIMESTAMP '2025-07-07 22:00:00')::INT AS leaves,
    epoch(t_arrival - TIMESTAMP '2025-07-07 22:00:00')::INT AS arrives
FROM stop_connections WHERE service_date = '2025-07-08' AND t_arrival >= t_departure
UNION ALL
SELECT a.stop_id, b.stop_id, NULL, NULL
FROM placed_stops a JOIN placed_stops b ON b.x BETWEEN a.x - 200 AND a.x + 200
WHERE sqrt(pow(a.x - b.x, 2) + pow(a.y - b.y, 2)) <= 200
