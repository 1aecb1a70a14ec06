import itertools
import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.samples import encode, nearest_on_edge
from wayline.functions import clock, polyline, wkt
from wayline.functions.arrays import count_leading_sql
from wayline.functions.documents import parse_json_object
from wayline.functions.geodesy import geodesic_steps
from wayline.functions.locate import locate
from wayline.functions.projection import to_degrees, to_plane, to_plane_if_valid
from wayline.functions.simplicity import is_simple
from wayline.functions.thinning import simplified_trajectory_indices

LINE_SCHEMA = "array<struct<x: double, y: double>>"


def evaluate(spark, column, schema, rows):
    return [
        row[0] for row in spark.createDataFrame(rows, schema).select(column).collect()
    ]


def evaluate_on_texts(spark, column, texts):
    return evaluate(spark, column, "text string", [(text,) for text in texts])


def test_clock_times_are_parsed_strictly(spark):
    valid = {"7:05:09": 25509, "07:05:09": 25509, "27:10:00": 97800, "00:00:00": 0}
    invalid = [
        None,
        "",
        "7.45",
        "12:61:00",
        "12:00:60",
        " 7:05:09",
        "7:05:09\n",
        "107:05:09",
        "7:5:9",
        "٧:05:09",
    ]
    assert evaluate_on_texts(
        spark, clock.parse_clock_time("text"), [*valid, *invalid]
    ) == [*valid.values(), *[None] * len(invalid)]


def test_compact_dates_are_parsed_strictly(spark):
    texts = ["20240229", "20250229", "2025078", "2025-07-08", "202507081", "", None]
    assert evaluate_on_texts(
        spark, F.expr(clock.compact_date_sql("text")).cast("string"), texts
    ) == ["2024-02-29", *[None] * 6]


def test_projection_matches_reference_point_and_round_trips(spark):
    coordinates = [
        (14.420917, 50.087008),
        *itertools.product([12.0, 17.3, 23.0], [47.0, 49.9, 52.0]),
    ]
    projected_df = to_plane(
        spark.createDataFrame(coordinates, "longitude double, latitude double")
    )
    rows = to_degrees(projected_df, names=("lon", "lat")).collect()
    assert (rows[0].x, rows[0].y) == pytest.approx(
        (-742846.681, -1043067.644), abs=1e-3
    )
    for row in rows:
        assert (row.lon, row.lat) == pytest.approx(
            (row.longitude, row.latitude), abs=0.01 / 111_000
        )


def test_invalid_coordinates_are_not_projected(spark):
    coordinates = [
        (0.0, 0.0),
        (None, 50.0),
        (14.0, None),
        (11.999, 50.0),
        (14.0, 52.001),
        (math.nan, 50.0),
    ]
    projected_df = to_plane_if_valid(
        spark.createDataFrame(coordinates, "longitude double, latitude double")
    )
    assert {(row.x, row.y) for row in projected_df.collect()} == {(None, None)}


def test_geodesics_match_published_lengths(spark):
    cases = [
        ((0, 0, 0, 90), 10001965.729313),
        ((0, 0, 90, 0), 10018754.171395),
        ((0, 0, 180, 0), 20003931.458625),
        ((179.5, 0, -179.5, 0), 111319.490793),
        ((14, 50, 14, 50), 0),
        # The three worked examples of Karney (2013): short, long and nearly antipodal.
        ((0, -30.12345, 0.00005, -30.12344), 4.944208),
        ((0, 40, 137.84490004377, 41.79331020506), 10_000_000),
        ((0, -30, 179.8, 29.9), 19989832.827610),
    ]
    rows = [
        ([float(lon1), float(lon2)], [float(lat1), float(lat2)])
        for (lon1, lat1, lon2, lat2), _ in cases
    ]
    results = evaluate(
        spark,
        geodesic_steps("lon", "lat"),
        "lon array<double>, lat array<double>",
        rows,
    )
    assert [distances[1] for distances in results] == pytest.approx(
        [metres for _, metres in cases], abs=2e-4
    )


def test_binary_search_count_matches_linear_scan(spark):
    rows = [
        ([(v // 2,) for v in range(n)], bound)
        for n in range(18)
        for bound in range(-1, 10)
    ]
    counts = evaluate(
        spark,
        F.expr(count_leading_sql("a", "v", "< b")),
        "a array<struct<v: int>>, b int",
        rows,
    )
    assert counts == [sum(v < bound for (v,) in values) for values, bound in rows]


def random_lattice_line(rng, n_vertices, grid_size):
    return [
        (float(rng.randrange(grid_size)), float(rng.randrange(grid_size)))
        for _ in range(n_vertices)
    ]


def test_locate_matches_brute_force(spark):
    rng = random.Random(1)
    rows = [
        (
            random_lattice_line(rng, rng.randint(2, 40), grid_size),
            random_lattice_line(rng, 20, grid_size + 2),
        )
        for grid_size in [1, 3, 50] * 30
    ]
    results = evaluate(
        spark,
        locate("line", "points"),
        f"line {LINE_SCHEMA}, points {LINE_SCHEMA}",
        rows,
    )
    for (line, points), locations in zip(rows, results):
        lengths = [math.dist(*edge) for edge in itertools.pairwise(line)]
        for point, nearest in zip(points, locations, strict=True):
            candidates = [
                nearest_on_edge(point, *edge) for edge in itertools.pairwise(line)
            ]
            edge = next(
                i
                for i, candidate in enumerate(candidates)
                if candidate[0] <= min(candidates)[0] + 1e-6
            )
            distance, edge_fraction = candidates[edge]
            line_fraction = (sum(lengths[:edge]) + edge_fraction * lengths[edge]) / (
                sum(lengths) or 1
            )
            assert tuple(nearest) == pytest.approx(
                (edge + edge_fraction, line_fraction, distance), abs=1e-9
            )


def test_locate_returns_null_for_missing_line_or_point(spark):
    origin, null_point = (0.0, 0.0), (None, None)
    rows = [(line, [origin]) for line in (None, [], [origin, null_point])]
    rows += [([origin], [null_point, (3.0, 4.0)]), ([origin], [])]
    results = evaluate(
        spark,
        locate("line", "points"),
        f"line {LINE_SCHEMA}, points {LINE_SCHEMA}",
        rows,
    )
    assert results == [[None], [None], [None], [None, (0, 0, 5)], []]


def exact_edge_intersection(a, b, c, d):
    """Return the endpoints of the intersection of two edges, using exact arithmetic."""

    def cross(o, p, q):
        return (p[0] - o[0]) * (q[1] - o[1]) - (p[1] - o[1]) * (q[0] - o[0])

    def is_on_edge(p, start, end):
        return cross(start, end, p) == 0 and min(start, end) <= p <= max(start, end)

    candidates = [a, b, c, d]
    if denominator := cross(c, d, a) - cross(c, d, b):
        fraction = Fraction(cross(c, d, a), denominator)
        candidates.append(
            (a[0] + fraction * (b[0] - a[0]), a[1] + fraction * (b[1] - a[1]))
        )
    return {p for p in candidates if is_on_edge(p, a, b) and is_on_edge(p, c, d)}


def brute_force_is_simple(line):
    edges = [(a, b) for a, b in itertools.pairwise(line) if a != b]
    for (i, edge_i), (j, edge_j) in itertools.combinations(enumerate(edges), 2):
        allowed = {edge_i[1]} if j == i + 1 else set()
        if (i, j) == (0, len(edges) - 1) and j > 1 and edge_i[0] == edge_j[1]:
            allowed = {edge_i[0]}
        if exact_edge_intersection(*edge_i, *edge_j) - allowed:
            return False
    return True if edges else None


def test_is_simple_matches_brute_force(spark):
    rng = random.Random(2)
    lines = [
        [(int(x), int(y)) for x, y in random_lattice_line(rng, rng.randint(0, 7), 4)]
        for _ in range(3000)
    ]
    lines += [line + line[:1] for line in lines]
    rows = [([(14 + x * 1e-6, 50 + y * 1e-6) for x, y in line],) for line in lines]
    results = evaluate(
        spark, is_simple("line"), "line array<struct<lon: double, lat: double>>", rows
    )
    assert results == [brute_force_is_simple(line) for line in lines]
    assert set(results) == {True, False, None}


def test_polyline_encoding_round_trips(spark):
    rng = random.Random(3)
    lines = [
        [
            (round(rng.uniform(-180, 180), 6), round(rng.uniform(-90, 90), 6))
            for _ in range(n)
        ]
        for n in (0, 1, 2, 50, 0, 7) * 5
    ]
    encoded_lines = [encode(line) for line in lines]
    assert evaluate_on_texts(spark, polyline.decode("text"), encoded_lines) == lines
    assert evaluate_on_texts(spark, polyline.vertex_count("text"), encoded_lines) == [
        len(line) for line in lines
    ]


def test_vertex_count_is_null_for_malformed_polylines(spark):
    # Deliberately malformed: an incomplete coordinate pair, a truncated number, and characters outside the alphabet.
    assert set(
        evaluate_on_texts(
            spark,
            polyline.vertex_count("text"),
            ["???", "??_", "? ", "??\n", "?é", None],
        )
    ) == {None}


def test_wkt_is_parsed_into_parts_and_rings(spark):
    texts = [
        "SRID=5514;point(1 -2.5e1)",
        "SRID=4326;MULTIPOLYGON ( ((0 0,1 1) , (2 2, 3\t3)) ,(( 4 4, 5 5 )) )",
    ]
    assert evaluate_on_texts(spark, wkt.parse("text"), texts) == [
        (5514, "POINT", [[[(1, -25)]]]),
        (
            4326,
            "MULTIPOLYGON",
            [[[(0, 0), (1, 1)], [(2, 2), (3, 3)]], [[(4, 4), (5, 5)]]],
        ),
    ]


def test_malformed_wkt_returns_null_and_long_wkt_parses(spark):
    # Deliberately malformed WKT.
    bodies = "POINT EMPTY|POINT (1)|POINT (1 2, 3 4)|LINESTRING (1 2, 3|POLYGON (1 2, 3 4)|POINT (1 2) x".split(
        "|"
    )
    assert set(
        evaluate_on_texts(
            spark,
            wkt.parse("text"),
            ["POINT (1 2)", *(f"SRID=4326;{body}" for body in bodies)],
        )
    ) == {None}
    long_wkt = (
        "SRID=4326;LINESTRING (" + ", ".join(f"{i} 1.5" for i in range(100_000)) + ")"
    )
    assert evaluate_on_texts(
        spark, F.size(wkt.parse("text").parts[0][0]), [long_wkt]
    ) == [100_000]


def test_json_parser_accepts_only_a_single_complete_object(spark):
    # Deliberately malformed responses.
    invalid = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1},{"a": 2}',
        '{"a": 1}]',
        '[{"a": 1}]',
        "{'a': 1}",
        "null",
        "3",
        "",
        None,
    ]
    valid = [' {"a": 1, "b": [2]}\n', '{"a": "one"}', "{}"]
    parsed = evaluate_on_texts(
        spark, parse_json_object("text", "a: int"), invalid + valid
    )
    assert [row and [row.a] for row in parsed] == [
        *[None] * len(invalid),
        [1],
        [None],
        [None],
    ]


def test_duplicate_json_keys_keep_last_value_and_otherwise_parse_normally(spark):
    # Deliberately malformed responses, and fields of the wrong type.
    invalid = [
        '"a": 1',
        '"a": 1} x',
        '"a": 1},{"a": 2}',
        '"a": 1}]',
        "'a': 1}",
        '"a": NaN}',
        '"a": 1,}',
    ]
    valid = ['"a": "one"}', '"a": "2", "b": 7}']
    valid += ['"b": [{"c": {"d": 5}}, 3, null, [{}], {"c": []}, {"c": "{}"}], "a": 1}']
    column = parse_json_object("text", "a: int, b: array<struct<c: struct<d: string>>>")
    baseline, with_duplicates = (
        evaluate_on_texts(spark, column, [prefix + text for text in invalid + valid])
        for prefix in ("{", '{"n":1,"n":2,')
    )
    assert baseline == with_duplicates and [row is None for row in baseline] == [
        True
    ] * len(invalid) + [False] * len(valid)
    assert evaluate_on_texts(spark, column, ['{"a": 1, "a": 2}'])[0].a == 2


def test_type_coercion_is_consistent_across_json_parsers(spark):
    values = [
        "3.0",
        "3.7",
        "-2",
        "1e2",
        "1.50",
        "12345678901",
        "1" * 30,
        '"3"',
        '"3.0"',
        '" 4 "',
    ]
    values += [
        '"true"',
        '"NaN"',
        '""',
        "true",
        "null",
        '{"z": 1.0, "a": [ 1 ]}',
        '[1.0, "2", null]',
        "[]",
    ]
    values += ['"\\u00e9"', "0", "1e999", "12345678.5"]
    fields_ddl = "i: int, d: double, s: string, b: boolean, l: array<int>"
    bodies = [", ".join(f'"{name}": {value}' for name in "idsbl") for value in values]
    texts = [f'{body}, "rows": [{{"in": {{{body}}}}}]}}' for body in bodies]
    column = F.to_json(
        parse_json_object(
            "text", f"{fields_ddl}, rows: array<struct<in: struct<{fields_ddl}>>>"
        )
    )
    baseline, with_duplicates = (
        evaluate_on_texts(spark, column, [prefix + text for text in texts])
        for prefix in ("{", '{"n":1,"n":2,')
    )
    assert baseline == with_duplicates and baseline[0].startswith('{"i":3,')
    assert (
        evaluate_on_texts(spark, column, [f'{{"n": "{"x" * 21_000_000}", {texts[0]}'])
        == baseline[:1]
    )


def test_simplifying_long_constant_speed_trajectory_uses_little_memory(spark):
    path_sql = "transform(sequence(0, 49999), i -> struct(8D * i AS x, 3 * sin(i) AS y, double(i) AS t_s)) AS path"
    assert spark.range(1).selectExpr(path_sql).select(
        simplified_trajectory_indices("path", 10)
    ).first()[0] == [0, 49_999]


def test_trajectory_simplification_keeps_fewest_points(spark):
    def is_within_tolerance(path, i, j):
        (x1, y1, t1), (x2, y2, t2) = path[i], path[j]
        samples = [((t - t1) / (t2 - t1), (x, y)) for x, y, t in path[i:j]]
        return all(
            math.dist(point, (x1 + fraction * (x2 - x1), y1 + fraction * (y2 - y1)))
            <= 10
            for fraction, point in samples
        )

    rng = random.Random(4)
    paths = [
        [
            (20 * i + rng.gauss(0, sigma), rng.gauss(0, sigma), i + rng.random() / 5)
            for i in range(n)
        ]
        for n, sigma in itertools.product([1, 2, 3, 30, 60], [0, 3, 6, 30])
    ]
    schema = "path array<struct<x: double, y: double, t_s: double>>"
    for path, indices in zip(
        paths,
        evaluate(
            spark,
            simplified_trajectory_indices("path", 10),
            schema,
            [(path,) for path in paths],
        ),
    ):
        min_points = [1]
        for j in range(1, len(path)):
            min_points.append(
                1
                + min(
                    min_points[i] for i in range(j) if is_within_tolerance(path, i, j)
                )
            )
        assert (indices[0], indices[-1], len(indices)) == (
            0,
            len(path) - 1,
            min_points[-1],
        )
        assert all(
            is_within_tolerance(path, i, j) for i, j in itertools.pairwise(indices)
        )


def test_named_time_zone_handles_daylight_saving_time(spark):
    days_df = spark.sql(
        "SELECT explode(array(DATE '2025-01-15', DATE '2025-03-30', DATE '2025-07-08')) AS day"
    )
    spark.conf.set(clock.TIME_ZONE_CONF, "Europe/Prague")
    try:
        timestamps_df = days_df.withColumn(
            "t", clock.service_time_to_timestamp("day", "8 * 3600")
        )
        result_df = timestamps_df.select(
            F.expr("unix_seconds(t) % 86400 / 3600"),
            clock.local_seconds("t"),
            clock.local_date("t"),
        )
    finally:
        spark.conf.unset(clock.TIME_ZONE_CONF)
    assert result_df.collect() == [
        (utc_hour, 8 * 3600, day)
        for utc_hour, (day,) in zip((7, 6, 6), days_df.collect())
    ]
