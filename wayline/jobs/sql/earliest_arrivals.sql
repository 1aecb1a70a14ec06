WITH RECURSIVE reached(stop_id, arrival_s) USING KEY (stop_id) AS (
    SELECT stop_id, 28800 FROM central_stops
    UNION ALL
    SELECT to_stop_id, min(coalesce(arrives, r.arrival_s + 180))
    FROM reached r JOIN rides_and_walks ON from_stop_id = r.stop_id
        LEFT JOIN recurring.reached known ON known.stop_id = to_stop_id
    WHERE coalesce(leaves >= r.arrival_s, true)
        AND coalesce(coalesce(arrives, r.arrival_s + 180) < known.arrival_s, true)
    GROUP BY to_stop_id)
SELECT stop_id, arrival_s, arrival_s - 28800 AS travel_s FROM reached
