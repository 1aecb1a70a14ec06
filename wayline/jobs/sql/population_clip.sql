WITH crossings AS (
    SELECT latitude, list(lon1 + (latitude - lat1) / (lat2 - lat1) * (lon2 - lon1)) AS longitudes
    FROM (SELECT DISTINCT latitude FROM population_pixels) JOIN province_edges ON (lat1 > latitude) != (lat2 > latitude)
    GROUP BY ALL)
SELECT p.*, pixel_row - min(pixel_row) OVER w AS crop_row, pixel_col - min(pixel_col) OVER w AS crop_col
FROM population_pixels p JOIN crossings USING (latitude)
WHERE len(list_filter(longitudes, lambda crossing: crossing > longitude)) % 2 = 1
    OR list_contains(longitudes, longitude)
WINDOW w AS (PARTITION BY tile_id)
