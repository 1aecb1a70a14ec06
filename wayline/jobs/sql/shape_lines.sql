WITH tangled AS (WITH vertices AS (SELECT shape_id AS line, * FROM shape_places) $tangled_lines)
SELECT shape_id, count(*)::INT AS n_points, max(along_m) AS length_m,
    arg_min([x, y], vertex_no) = arg_max([x, y], vertex_no) AS is_closed,
    shape_id NOT IN (SELECT line FROM tangled) AS is_simple
FROM shape_vertices GROUP BY shape_id
