WITH read AS (
    SELECT DISTINCT *, json_extract(try_cast(reply AS JSON), '$.tracepoints[*]') AS traced,
        list_position(list_transform(traced, lambda t: coalesce(
            json_type(t, '$.location[0]') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            AND json_type(t, '$.location[1]') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), false)), false) - 1 AS gap
    FROM matcher_replies
        LEFT JOIN (SELECT request_id, count(*) AS n FROM reply_vertices GROUP BY ALL) USING (request_id))
SELECT *,
    CASE WHEN len(points) < 2 THEN 'InsufficientPoints' WHEN status_code >= 400 THEN 'HTTPError'
        WHEN status_code IS NULL OR len(traced) IS DISTINCT FROM len(points) OR coalesce(n, 0) < 2 THEN 'Unreadable'
        WHEN gap >= 0 THEN 'TracepointNone' ELSE 'Matched' END AS outcome
FROM read
