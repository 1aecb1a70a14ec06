SELECT district_id, hour_from, district, avg(speed) AS avg_speed_kmh, count(*) AS segment_count
FROM district_segments WHERE duration_s != 0 GROUP BY ALL
