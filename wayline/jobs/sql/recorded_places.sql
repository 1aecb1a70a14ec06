WITH places AS (
    SELECT DISTINCT longitude, latitude FROM vehicle_positions
    WHERE longitude BETWEEN 12 AND 23 AND latitude BETWEEN 47 AND 52)
$to_plane
