SELECT feature_id AS mall_id, feature_name AS name, longitude, latitude,
    2 * 6371.0087714 * asin(sqrt(pow(sin(radians(latitude - 50.087008) / 2), 2)
        + cos(radians(latitude)) * cos(radians(50.087008)) * pow(sin(radians(longitude - 14.420917) / 2), 2)))
        AS distance_km
FROM layer_vertices WHERE layer = 'mall'
