-- The rows of `places` (x, y) with longitude and latitude.
SELECT unnest(place), degrees(atan2(gy, gx)) AS longitude,
    degrees(atan2(gz + e2 * 6378137 / sqrt(1 - e2) * pow(sin(q), 3), rho - e2 * 6378137 * pow(cos(q), 3))) AS latitude
FROM (
    SELECT *, 6.694379990141317e-3 AS e2, sqrt(gx * gx + gy * gy) AS rho, atan(gz / rho / sqrt(1 - e2)) AS q
    FROM (
        SELECT place, a / sqrt(1 - pow(e * sin(phi), 2)) AS nu, nu * cos(phi) * cos(lon) + 589 AS gx,
            nu * cos(phi) * sin(lon) + 76 AS gy, nu * (1 - e * e) * sin(phi) + 480 AS gz
        FROM (
            SELECT *, lon0 - asin(cos(t) * sin(d) / cos(u)) / b AS lon,
                list_reduce([u, u, u, u, u, u, u, u], lambda guess, same: 2 * atan(
                    pow(tan(same / 2 + pi() / 4) / t0, 1 / b) * pow((1 + e * sin(guess)) / (1 - e * sin(guess)), e / 2)
                ) - pi() / 2) AS phi
            FROM (
                SELECT places AS place, k.*, atan2(-x, -y) / n AS d,
                    2 * atan(pow(r0 / sqrt(x * x + y * y), 1 / n) * tan(pi() / 4 + p / 2)) - pi() / 2 AS t,
                    asin(cos(axis) * sin(t) - sin(axis) * cos(t) * cos(d)) AS u
                FROM places JOIN krovak_constants k ON true))))
