WITH places AS (
    SELECT stop_id, x AS stop_x, y AS stop_y, 14.420917e0 AS longitude, 50.087008e0 AS latitude FROM placed_stops)
SELECT stop_id FROM ($to_plane) WHERE sqrt(pow(x - stop_x, 2) + pow(y - stop_y, 2)) <= 500
