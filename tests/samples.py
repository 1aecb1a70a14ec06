"""Builders for small test inputs. All IDs, names and locations that tests pass to them are synthetic."""

import datetime
import json
import math
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wayline.region import CENTRE
from wayline.sources.tables import SCHEMAS, WEEKDAYS

BASE_TIME = datetime.datetime(2025, 7, 11, 6, tzinfo=datetime.UTC)
DAILY_SERVICE = {
    "service_id": "daily",
    **dict.fromkeys(WEEKDAYS, 1),
    "start_date": "20250705",
    "end_date": "20250718",
}


def make_arrow_table(name: str, rows: list) -> pa.Table:
    """Build an Arrow table with the named input schema. Each row is a dict or a tuple of the leading columns."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    return pa.Table.from_pylist(
        [r if isinstance(r, dict) else dict(zip(schema.names, r)) for r in rows], schema
    )


def make_input_df(spark: SparkSession, name: str, rows: list) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(name, rows), StructType.fromDDL(SCHEMAS[name])
    )


def append_input_file(folder: Path, name: str, rows: list | pa.Table) -> None:
    """Append a Parquet part file to an input table."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    rows = rows if isinstance(rows, pa.Table) else make_arrow_table(name, rows)
    pq.write_table(rows, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def make_data_dir(folder: Path, **tables: list) -> str:
    """Write all input tables to `folder` and return its path. Omitted tables are empty."""
    for name in SCHEMAS:
        append_input_file(folder, name, tables.get(name, []))
    return str(folder)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls last."""
    table = (df.selectExpr(*columns) if columns else df).toArrow()
    return sorted(
        zip(*table.to_pydict().values()),
        key=lambda row: [(value is None, value) for value in row],
    )


def place(east_m: float, north_m: float = 0) -> tuple[float, float]:
    """Convert an offset in metres from the centre to an approximate (longitude, latitude), rounded to six decimals."""
    return round(CENTRE[0] + east_m / 71_566, 6), round(
        CENTRE[1] + north_m / 111_231, 6
    )


def timestamp_after(seconds: float) -> datetime.datetime:
    return BASE_TIME + datetime.timedelta(seconds=seconds)


def shape(shape_id: str, *offsets: tuple) -> list[tuple]:
    return [
        (shape_id, 10 * i, *place(*offset)[::-1]) for i, offset in enumerate(offsets)
    ]


def stop(stop_id: str, east_m: float, north_m: float = 0) -> tuple:
    return (stop_id, f"Stop {stop_id}", *place(east_m, north_m)[::-1])


def make_road(road_id: int, *offsets: tuple, oneway: bool | None = None) -> tuple:
    return (
        road_id,
        "road",
        None,
        oneway,
        f"SRID=4326;LINESTRING {ring_wkt([place(*offset) for offset in offsets])}",
    )


def ring_wkt(vertices) -> str:
    return "(" + ", ".join(f"{x} {y}" for x, y in vertices) + ")"


def encode(line: list[tuple[float, float]]) -> str:
    """Encode (longitude, latitude) vertices as a polyline with six-decimal precision."""
    encoded, previous = "", (0, 0)
    for lon, lat in line:
        current = round(lat * 1e6), round(lon * 1e6)
        for delta in (current[0] - previous[0], current[1] - previous[1]):
            zigzag = -2 * delta - 1 if delta < 0 else 2 * delta
            while zigzag >= 32:
                encoded = encoded + chr(95 + zigzag % 32)
                zigzag = zigzag // 32
            encoded += chr(63 + zigzag)
        previous = current
    return encoded


def make_matcher_reply(
    request_id: int, ids: tuple, line: list[tuple], gps_fixes: list[tuple]
) -> tuple:
    """Build a successful map matcher response row. `line` has offsets in metres; `gps_fixes` has (seconds, *offset)."""
    points = [
        dict(zip(("lon", "lat"), place(*offset)), fetch_time=timestamp_after(seconds))
        for seconds, *offset in gps_fixes
    ]
    body = {
        "matchings": [{"geometry": encode([place(*offset) for offset in line])}],
        "tracepoints": [{"location": [point["lon"], point["lat"]]} for point in points],
    }
    return request_id, *ids, points, 200, json.dumps(body)


def report(folder: Path, name: str) -> dict:
    return json.loads((folder / f"{name}.json").read_text())


def nearest_on_edge(point, start, end) -> tuple[float, float]:
    """Return the distance from a point to an edge, and the nearest point's fractional position along the edge."""
    dx, dy = end[0] - start[0], end[1] - start[1]
    fraction = (
        ((point[0] - start[0]) * dx + (point[1] - start[1]) * dy) / (dx * dx + dy * dy)
        if dx or dy
        else 0
    )
    fraction = min(1, max(0, fraction))
    return (
        math.dist(point, (start[0] + fraction * dx, start[1] + fraction * dy)),
        fraction,
    )
