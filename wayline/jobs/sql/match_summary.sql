SELECT outcome, count(*) AS n_tracks, count(DISTINCT trip_id) AS n_trips, count(DISTINCT vehicle_id) AS n_vehicles,
    sum(len(points))::BIGINT AS n_points, count(*) / (SELECT count(*) FROM matcher_replies) AS track_share
FROM reply_outcomes GROUP BY outcome
