SELECT 'route_type_share' AS report, count(*) AS row_count FROM route_type_share
UNION ALL SELECT 'border_crossing_trips', count(*) FROM border_crossing_trips
UNION ALL SELECT 'routes_per_segment', count(*) FROM routes_per_segment
UNION ALL SELECT 'population_clip', count(*) FROM population_clip
UNION ALL SELECT 'province_grid', count(*) FROM province_grid
UNION ALL SELECT 'grid_trip_counts', count(*) FROM grid_trip_counts
UNION ALL SELECT 'mall_center_distances', count(*) FROM mall_center_distances
UNION ALL SELECT 'mall_trip_intervals', count(*) FROM mall_trip_intervals
UNION ALL SELECT 'schedule_speeds', count(*) FROM schedule_speeds
UNION ALL SELECT 'fast_bus_segments', count(*) FROM fast_bus_segments
UNION ALL SELECT 'district_speeds', count(*) FROM district_speeds
