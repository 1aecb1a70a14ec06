-- The listed vertices of the usable features, as written.
WITH texts AS (
    SELECT *,
        regexp_extract(geom, '^SRID=(4326|5514);\s*([A-Za-z]+)\s*(\(.*\))\s*\z', ['srid', 'kind', 'body']) AS found,
        upper(found['kind']) AS geometry_type,
        regexp_replace(found['body'], '[-+]?[0-9.]+(e[-+]?[0-9]+)?\s+[-+]?[0-9.]+(e[-+]?[0-9]+)?', 'p', 'gi') AS outline
    FROM map_layers),
parts AS (
    SELECT *, unnest(list) AS rings, generate_subscripts(list, 1) AS part
    FROM (SELECT *, regexp_split_to_array(found['body'], '\)\s*\)\s*,') AS list FROM texts)
    WHERE regexp_full_match(layer || ' ' || geometry_type || translate(outline, '() ', '<>'),
        'mall POINT<p>|road LINESTRING<p(,p)+>|(province|district) '
        || '(POLYGON<<p(,p){3,}>(,<p(,p){3,}>)*>|MULTIPOLYGON<<<p(,p){3,}>((,|>,<)<p(,p){3,}>)*>>)')),
rings AS (
    SELECT * EXCLUDE (list), unnest(list) AS places, generate_subscripts(list, 1) AS ring
    FROM (SELECT * EXCLUDE (list), regexp_split_to_array(rings, '\)\s*,') AS list FROM parts)),
listed AS (
    SELECT *, list_transform(string_split(places, ','), lambda p:
        try_cast(regexp_extract_all(p, '[^\s()]+') AS DOUBLE[])) AS list
    FROM rings
    QUALIFY layer IN ('mall', 'road') OR bool_and(list[1] = list[-1]) OVER (PARTITION BY feature_id))
SELECT feature_id, layer, feature_name, oneway, geometry_type, try_cast(found['srid'] AS INT) AS srid, part, ring,
    generate_subscripts(list, 1) AS vertex_no, unnest(list) AS given
FROM listed
