-- Successive stops of each trip, and whether the line cannot be cut between them.
SELECT trip_id, stop_sequence AS stop1_sequence, lead(stop_sequence) OVER w AS stop2_sequence, num_stops, route_id,
    service_id, shape_id, stop_id AS stop1_id, lead(stop_id) OVER w AS stop2_id, arrival_s AS stop1_arrival_s,
    lead(arrival_s) OVER w AS stop2_arrival_s, perc AS perc1, lead(perc) OVER w AS perc2,
    coalesce(perc1 > perc2, true) AS bad
FROM trip_stops WINDOW w AS (PARTITION BY trip_id ORDER BY stop_sequence)
QUALIFY stop2_sequence IS NOT NULL
