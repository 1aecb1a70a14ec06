SELECT * EXCLUDE (point_no) FROM match_prepare
