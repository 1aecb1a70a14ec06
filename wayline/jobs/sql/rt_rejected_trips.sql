SELECT trip_id, route_id, startdate, reason, count(*)::INT AS n_instants, n_vehicles
FROM observed_instants WHERE reason IS NOT NULL GROUP BY ALL
