SELECT request_id, startdate, leg_no, vertex_no, longitude, latitude,
    (epoch_us(start_time) - epoch_us(startdate) + 7200000000 + if(abs(end_frac - start_frac) <= 1e-12, 0,
        round((epoch_us(end_time) - epoch_us(start_time)) * (fraction - start_frac) / (end_frac - start_frac)))
    ) / 1e6 AS t_s
FROM rt_legs JOIN rt_vertex_fractions USING (request_id)
WHERE fraction BETWEEN least(start_frac, end_frac) - 1e-12 AND greatest(start_frac, end_frac) + 1e-12
