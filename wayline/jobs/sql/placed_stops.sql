WITH places AS (
    SELECT stop_id, stop_name, stop_lon AS longitude, stop_lat AS latitude
    FROM stops WHERE stop_lon BETWEEN 12 AND 23 AND stop_lat BETWEEN 47 AND 52 AND isfinite(stop_lon + stop_lat))
$to_plane
