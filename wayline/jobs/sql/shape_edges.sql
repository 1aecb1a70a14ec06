SELECT a.shape_id, a.vertex_no, a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2, a.fraction AS f1, b.fraction AS f2
FROM shape_vertices a JOIN shape_vertices b ON a.shape_id = b.shape_id AND b.vertex_no = a.vertex_no + 1
