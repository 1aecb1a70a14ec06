WITH runs AS (
    SELECT trip_id, route_id, service_date, epoch_us(min(t_arrival)) AS first_us, epoch_us(max(t_arrival)) AS last_us
    FROM arrivals_departures WHERE t_arrival IS NOT NULL GROUP BY ALL)
SELECT route_id, service_date, count(*) AS n_scheduled, count(*) FILTER (seen) AS n_observed,
    n_observed / n_scheduled AS coverage
FROM (
    SELECT *, EXISTS (
        SELECT 1 FROM vehicle_positions p
        WHERE p.trip_id = runs.trip_id
            AND epoch_us(fetch_time) BETWEEN first_us - 3600000000 AND last_us + 3600000000) AS seen
    FROM runs)
GROUP BY route_id, service_date
