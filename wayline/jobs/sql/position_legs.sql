-- Distances by Vincenty's iteration, which holds for all but nearly opposite places.
WITH RECURSIVE legs AS (
    SELECT a.track, a.k, a.vehicle_id, a.trip_id, a.route_id, a.fetch_time AS start_time, b.fetch_time AS end_time,
        1 / 298.257223563e0 AS f, radians(b.longitude - a.longitude) AS l,
        atan((1 - f) * tan(radians(a.latitude))) AS u1, atan((1 - f) * tan(radians(b.latitude))) AS u2
    FROM track_points a JOIN track_points b ON a.track = b.track AND b.k = a.k + 1),
passes(track, k, pass, sigma, sin_a, cos2_a, mid, lam) AS (
    SELECT track, k, 0, 0e0, 0e0, 0e0, 0e0, l FROM legs
    UNION ALL
    SELECT track, k, pass + 1, s, sa, 1 - sa * sa, m,
        l + (1 - c) * f * sa * (s + c * sin(s) * (m + c * cos(s) * (2 * m * m - 1)))
    FROM (
        SELECT *, if(s = 0, 0, cos(u1) * cos(u2) * sin(lam) / sin(s)) AS sa,
            if(sa * sa >= 1, 0, cos(s) - 2 * sin(u1) * sin(u2) / (1 - sa * sa)) AS m,
            f / 16 * (1 - sa * sa) * (4 + f * (1 + 3 * sa * sa)) AS c
        FROM (
            SELECT *, atan2(sqrt(pow(cos(u2) * sin(lam), 2) + pow(cos(u1) * sin(u2) - sin(u1) * cos(u2) * cos(lam), 2)),
                sin(u1) * sin(u2) + cos(u1) * cos(u2) * cos(lam)) AS s
            FROM passes JOIN legs USING (track, k) WHERE pass < 7))),
series AS (
    SELECT *, cos2_a * (1 / pow(1 - f, 2) - 1) AS uu,
        1 + uu / 16384 * (4096 + uu * (-768 + uu * (320 - 175 * uu))) AS a,
        uu / 1024 * (256 + uu * (-128 + uu * (74 - 47 * uu))) AS b
    FROM passes JOIN legs USING (track, k) WHERE pass = 7)
SELECT vehicle_id, trip_id, route_id, k::INT AS leg_no, start_time, end_time,
    6378137 * (1 - f) * a * (sigma - b * sin(sigma) * (mid + b / 4 * (cos(sigma) * (2 * mid * mid - 1)
        - b / 6 * mid * (4 * pow(sin(sigma), 2) - 3) * (4 * mid * mid - 3)))) AS distance_m,
    (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS duration_s,
    3.6 * distance_m / nullif(duration_s, 0) AS speed_kmh
FROM series
