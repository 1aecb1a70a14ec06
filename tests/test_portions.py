"""The working memory of the line UDFs stays bounded as the batch size grows."""

import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tests.samples import encode, place
from wayline.functions import polyline
from wayline.functions.geometry import GEOMETRY, POLYGONS
from wayline.functions.locate import locate, locate_on_encoded
from wayline.functions.projection import PLANE_SRID
from wayline.functions.simplicity import edges_clash, is_simple
from wayline.functions.visits import visits

ZIGZAG = [place(20 * n, 10 * (n % 2)) for n in range(200)]
LINES = pa.array(
    [ZIGZAG, None, [*ZIGZAG[:50], ZIGZAG[5]], []],
    pa.list_(pa.struct([("lon", pa.float64()), ("lat", pa.float64())])),
)


def assert_memory_bounded(func, *columns):
    """Assert that a 4x larger batch gives the same per-row results in under 1.5x the peak memory, excluding output."""
    expected, peaks = func(*columns), []
    for copies in (500, 2000):
        batch = [pa.concat_arrays([column] * copies) for column in columns]
        tracemalloc.start()
        try:
            result = func(*batch)
            retained_bytes, peak_bytes = tracemalloc.get_traced_memory()
        finally:
            tracemalloc.stop()
        assert result.equals(pa.concat_arrays([expected] * copies))
        peaks.append(peak_bytes - retained_bytes)
    assert peaks[1] < 1.5 * peaks[0]


def test_polyline_decode_memory_is_bounded():
    assert_memory_bounded(
        polyline.decode.func, pa.array([encode(ZIGZAG), None, encode(ZIGZAG[::-3]), ""])
    )


def test_is_simple_memory_is_bounded():
    assert is_simple.func(LINES).to_pylist() == [True, None, False, None]
    assert_memory_bounded(is_simple.func, LINES)


def test_locate_memory_is_bounded(monkeypatch):
    monkeypatch.setattr(F, "arrow_udf", lambda _: lambda func: func)
    assert_memory_bounded(
        locate,
        LINES,
        pa.array([ZIGZAG[::10], ZIGZAG[:2], [None, ZIGZAG[70]], None], LINES.type),
    )


def test_locate_on_encoded_matches_separate_steps_and_decodes_in_chunks(monkeypatch):
    monkeypatch.setattr(F, "arrow_udf", lambda _: lambda func: func)
    encoded = pa.array([encode(ZIGZAG), None, encode(ZIGZAG[::-3]), ""])
    points = pa.array([ZIGZAG[::10], ZIGZAG[:2], [None, ZIGZAG[70]], None], LINES.type)
    lines = polyline.decode.func(encoded)
    assert locate_on_encoded(encoded, points, 0).flatten() == [
        lines,
        locate(lines, points, 0),
        locate(lines, lines, 0),
    ]

    expected = locate_on_encoded(encoded, points, 0)
    decode = polyline.vertices
    chunk_sizes = []
    monkeypatch.setattr(
        "wayline.functions.locate.vertices",
        lambda chunk: chunk_sizes.append(len(chunk)) or decode(chunk),
    )
    actual = locate_on_encoded(
        *(pa.concat_arrays([column] * 2000) for column in (encoded, points)), 0
    )
    assert actual.equals(pa.concat_arrays([expected] * 2000))
    assert max(chunk_sizes) < 500


def test_locate_on_encoded_works_after_decode_udf(spark):
    tracks = (
        spark.range(1)
        .select(F.lit(encode(ZIGZAG)).alias("text"))
        .withColumn("line", polyline.decode("text"))
    )
    line, located = tracks.select("line", locate_on_encoded("text", "line", 0)).first()
    assert (
        len(line) == len(ZIGZAG)
        and located.line == line
        and located.points == located.vertices
    )


def test_locate_memory_is_bounded_on_self_overlapping_line(monkeypatch):
    monkeypatch.setattr(F, "arrow_udf", lambda _: lambda func: func)
    peaks = []
    for n in (500, 2000):
        overlapping_line = pa.array([[(i % 2, 0) for i in range(n)]], LINES.type)
        points = pa.array([[(i / n, 2) for i in range(n)]], LINES.type)
        tracemalloc.start()
        try:
            located = locate(overlapping_line, points).flatten()
            peaks.append(tracemalloc.get_traced_memory()[1])
        finally:
            tracemalloc.stop()
        assert np.array_equal(located.field("position"), np.arange(n) / n)
        assert located.field("distance").to_pylist() == [2] * n
    assert peaks[1] < 1.5 * peaks[0]


def test_edge_intersection_check_memory_is_bounded():
    edges = [
        {"edge_no": n, "n_edges": 500, "x1": n, "y1": 0, "x2": n + 1, "y2": 0}
        for n in range(100)
    ]
    edge_groups = pa.array([edges, [*edges, edges[5] | {"edge_no": 300}]])
    assert edges_clash.func(edge_groups).to_pylist() == [False, True]
    assert_memory_bounded(edges_clash.func, edge_groups)


def test_area_visits_memory_is_bounded():
    trajectory = [{"x": 16.0 * n, "y": 0.0, "t_s": 2.0 * n} for n in range(200)]
    ring = [(40, -8), (104, -8), (104, 8), (40, 8), (40, -8)]
    areas = pa.array([(PLANE_SRID, POLYGONS, [[ring]]), None], to_arrow_type(GEOMETRY))
    columns = pa.array([trajectory, trajectory]), areas, pa.array([0, 0])
    assert visits.func(*columns).to_pylist() == [
        [{"from_s": 5, "to_s": 13, "length_m": 64}],
        None,
    ]
    assert_memory_bounded(visits.func, *columns)
