SELECT tile_id, (k // width)::INT AS pixel_row, (k % width)::INT AS pixel_col,
    upper_left_lon + (pixel_col + 0.5) * scale_lon AS longitude,
    upper_left_lat + (pixel_row + 0.5) * scale_lat AS latitude,
    CASE WHEN isnan(value) OR value = nodata THEN NULL ELSE value END AS population
FROM (
    SELECT * EXCLUDE (band), unnest(band) AS value, generate_subscripts(band, 1) - 1 AS k
    FROM population_tiles WHERE len(band) = width * height)
