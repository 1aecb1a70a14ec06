-- Each stop time once, with its clock times in seconds.
SELECT trip_id, stop_sequence, stop_id, seconds[1] AS arrival_s, seconds[2] AS departure_s
FROM (
    SELECT DISTINCT *, list_transform([arrival_time, departure_time], lambda t:
        CASE WHEN regexp_full_match(t, '[0-9][0-9]?:[0-5][0-9]:[0-5][0-9]')
        THEN split_part(t, ':', 1)::INT * 3600 + split_part(t, ':', 2)::INT * 60 + split_part(t, ':', 3)::INT
        END) AS seconds
    FROM stop_times)
