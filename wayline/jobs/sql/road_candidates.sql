SELECT longitude, latitude, road_id, distance_m, along_m FROM road_places
