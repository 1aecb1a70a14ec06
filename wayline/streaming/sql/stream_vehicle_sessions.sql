WITH pauses AS (
    SELECT *,
        epoch_us(fetch_time) - epoch_us(lag(fetch_time) OVER (PARTITION BY vehicle_id ORDER BY fetch_time)) AS pause_us
    FROM utc_positions WHERE vehicle_id IS NOT NULL)
SELECT vehicle_id, min(fetch_time) AS session_start, max(fetch_time) AS session_end,
    count(DISTINCT fetch_time) AS n_polls,
    count(DISTINCT trip_id) AS n_trips
FROM (
    SELECT *, count(*) FILTER (pause_us > 300000000) OVER (PARTITION BY vehicle_id ORDER BY fetch_time) AS session
    FROM pauses)
GROUP BY vehicle_id, session
