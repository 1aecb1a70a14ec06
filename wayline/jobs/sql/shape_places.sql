-- The vertices of every shape that has a line, in degrees and in the plane.
WITH valid AS (
    SELECT DISTINCT shape_id, shape_pt_sequence, shape_pt_lon AS longitude, shape_pt_lat AS latitude
    FROM shapes WHERE shape_pt_lon BETWEEN 12 AND 23 AND shape_pt_lat BETWEEN 47 AND 52),
moved AS (
    SELECT * FROM valid
    QUALIFY [longitude, latitude] IS DISTINCT FROM
        lag([longitude, latitude]) OVER (PARTITION BY shape_id ORDER BY shape_pt_sequence)),
places AS (
    SELECT shape_id, row_number() OVER (PARTITION BY shape_id ORDER BY shape_pt_sequence)::INT AS vertex_no,
        longitude, latitude
    FROM moved QUALIFY count(*) OVER (PARTITION BY shape_id) > 1)
$to_plane
