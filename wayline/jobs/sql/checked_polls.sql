SELECT DISTINCT *, coalesce(status_code < 400 AND json_type(try_cast(payload AS JSON)) = 'OBJECT', false) AS good
FROM position_polls
