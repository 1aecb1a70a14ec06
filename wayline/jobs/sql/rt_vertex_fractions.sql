SELECT request_id, vertex_no, longitude, latitude, fraction
FROM matched_shapes JOIN line_fractions USING (request_id, longitude, latitude)
