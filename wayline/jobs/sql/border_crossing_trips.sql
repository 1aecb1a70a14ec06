SELECT trip_id, route_id, count(*) FILTER (begins AND inside)::INT AS n_inside,
    count(*) FILTER (begins AND NOT inside)::INT AS n_outside,
    sum(metres) FILTER (inside) AS inside_m, sum(metres) FILTER (NOT inside) AS outside_m
FROM (
    SELECT *, inside IS DISTINCT FROM lag(inside) OVER (PARTITION BY trip_id ORDER BY instant_no, t1) AS begins
    FROM province_pieces WHERE metres > 0)
GROUP BY trip_id, route_id HAVING n_inside >= 2
