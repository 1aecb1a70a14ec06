WITH places AS (SELECT * FROM population_clip),
homes AS (
    SELECT floor(x / 1000) AS cell_x, floor(y / 1000) AS cell_y, sum(population) AS total FROM ($to_plane) GROUP BY ALL)
SELECT g.*, coalesce(total, 0) AS residents, 1000 * trips_count / nullif(residents, 0) AS trips_per_1000,
    residents > 0 AND trips_count = 0 AS unserved
FROM grid_trip_counts g LEFT JOIN homes USING (cell_x, cell_y)
