WITH places AS (SELECT *, given[1] AS longitude, given[2] AS latitude FROM layer_places WHERE srid = 4326)
$to_plane
UNION ALL BY NAME
SELECT * FROM (WITH places AS (SELECT *, given[1] AS x, given[2] AS y FROM layer_places WHERE srid = 5514) $to_degrees)
