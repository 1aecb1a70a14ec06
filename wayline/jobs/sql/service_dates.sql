WITH days AS (
    SELECT *, unnest(generate_series(
        try_strptime(regexp_extract(start_date, '^[0-9]{8}\z'), '%Y%m%d'),
        try_strptime(regexp_extract(end_date, '^[0-9]{8}\z'), '%Y%m%d'), INTERVAL 1 DAY))::DATE AS service_date
    FROM service_calendar),
exceptions AS (
    SELECT service_id, try_strptime(regexp_extract(exception_date, '^[0-9]{8}\z'), '%Y%m%d')::DATE AS service_date,
        exception_type
    FROM (SELECT service_id, unnest(calendar_dates, recursive := true) FROM service_calendar))
SELECT service_id, service_date FROM days
WHERE [monday, tuesday, wednesday, thursday, friday, saturday, sunday][isodow(service_date)] = 1
UNION SELECT service_id, service_date FROM exceptions WHERE exception_type = 1 AND service_date IS NOT NULL
EXCEPT SELECT service_id, service_date FROM exceptions WHERE exception_type = 2
