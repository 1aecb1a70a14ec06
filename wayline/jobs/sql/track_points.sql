-- The distinct points on the globe, numbered within their numbered tracks.
SELECT *, dense_rank() OVER (ORDER BY vehicle_id, trip_id, route_id) AS track,
    row_number() OVER (PARTITION BY vehicle_id, trip_id, route_id ORDER BY fetch_time, longitude, latitude) AS k
FROM (SELECT *, count(*) AS copies FROM utc_positions WHERE abs(longitude) <= 180 AND abs(latitude) <= 90 GROUP BY ALL)
