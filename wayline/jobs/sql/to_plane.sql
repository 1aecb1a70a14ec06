-- The rows of `places` (longitude, latitude) with plane x and y, as in EPSG Guidance Note 7-2.
SELECT unnest(place), -r * sin(theta) AS x, -r * cos(theta) AS y
FROM (
    SELECT place, n * asin(cos(u) * sin(v) / cos(t)) AS theta,
        r0 * pow(tan(pi() / 4 + p / 2) / tan(t / 2 + pi() / 4), n) AS r
    FROM (
        SELECT *, asin(cos(axis) * sin(u) + sin(axis) * cos(u) * cos(v)) AS t
        FROM (
            SELECT *, b * (lon0 - atan2(gy, gx)) AS v,
                2 * atan(t0 * pow(tan(phi / 2 + pi() / 4), b) / pow((1 + e * sin(phi)) / (1 - e * sin(phi)), e * b / 2))
                    - pi() / 2 AS u
            FROM (
                SELECT *, sqrt(gx * gx + gy * gy) AS rho, atan(gz / rho / sqrt(1 - e * e)) AS q,
                    atan2(gz + e * e * a / sqrt(1 - e * e) * pow(sin(q), 3), rho - e * e * a * pow(cos(q), 3)) AS phi
                FROM (
                    SELECT places AS place,
                        6378137 / sqrt(1 - 6.694379990141317e-3 * pow(sin(radians(latitude)), 2)) AS nu,
                        nu * cos(radians(latitude)) * cos(radians(longitude)) - 589 AS gx,
                        nu * cos(radians(latitude)) * sin(radians(longitude)) - 76 AS gy,
                        nu * (1 - 6.694379990141317e-3) * sin(radians(latitude)) - 480 AS gz
                    FROM places
                ) JOIN krovak_constants ON true))))
