SELECT count(*) AS n_segments, count(*) FILTER (speed < 30) AS n_slow, n_slow / nullif(n_segments, 0) AS slow_share
FROM segment_paths WHERE duration_s != 0
