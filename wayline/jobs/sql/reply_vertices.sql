-- The decoded line of every reply whose first matching has one.
WITH encoded AS (
    SELECT DISTINCT request_id, try_cast(reply AS JSON) ->> '$.matchings[0].geometry' AS text FROM matcher_replies),
numbers AS (
    SELECT request_id, generate_subscripts(list, 1) AS k, unnest(list) AS number
    FROM (SELECT *, regexp_extract_all(text, '[_-~]*[?-^]') AS list FROM encoded)
    WHERE array_to_string(list, '') = text AND len(list) % 2 = 0),
moves AS (
    SELECT request_id, k, if(folded % 2 = 1, -(folded + 1) // 2, folded // 2) AS move
    FROM (
        SELECT *,
            list_sum(list_transform(range(len(number)), lambda i:
                ((ascii(number[i + 1]) - 63) % 32)::BIGINT << (5 * i)))
            AS folded
        FROM numbers))
SELECT request_id, (k // 2)::INT AS vertex_no, sum(move) FILTER (k % 2 = 0) OVER w / 1e6 AS longitude,
    sum(move) FILTER (k % 2 = 1) OVER w / 1e6 AS latitude
FROM moves WINDOW w AS (PARTITION BY request_id ORDER BY k) QUALIFY k % 2 = 0
