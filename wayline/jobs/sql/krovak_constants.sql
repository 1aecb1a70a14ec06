-- One row of the projection's parameters and derived constants.
SELECT 6377397.155::DOUBLE AS a, sqrt((2 - 1 / 299.1528128e0) / 299.1528128e0) AS e,
    radians(49.5) AS centre, radians(24 + 50 / 60) AS lon0, radians(78.5) AS p,
    radians(30 + 17 / 60 + 17.30311e0 / 3600) AS axis,
    sqrt(1 + e * e * pow(cos(centre), 4) / (1 - e * e)) AS b,
    tan(pi() / 4 + asin(sin(centre) / b) / 2) * pow((1 + e * sin(centre)) / (1 - e * sin(centre)), e * b / 2)
        / pow(tan(pi() / 4 + centre / 2), b) AS t0,
    sin(p) AS n,
    0.9999 * a * sqrt(1 - e * e) / (1 - pow(e * sin(centre), 2)) / tan(p) AS r0
