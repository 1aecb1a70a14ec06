WITH named AS (SELECT * FROM mall_trip_intervals WHERE shopping_name IS NOT NULL),
ranked AS (
    SELECT name AS shopping_name, avg(distance_km) AS distance_km,
        row_number() OVER (ORDER BY avg(distance_km), name)::INT AS distance_rank
    FROM mall_center_distances WHERE name IN (SELECT shopping_name FROM named) GROUP BY name)
SELECT shopping_name, interv, coalesce(trips_nearby, 0) AS trips_nearby, distance_km, distance_rank
FROM ranked JOIN (SELECT DISTINCT interv FROM named) ON true LEFT JOIN named USING (shopping_name, interv)
