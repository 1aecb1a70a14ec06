SELECT * EXCLUDE (path, duration_s, speed) FROM segment_paths
