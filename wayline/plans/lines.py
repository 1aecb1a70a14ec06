"""Deduplicate line geometries to avoid repeating spatial computations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.functions.arrays import fingerprint_sql
from wayline.operators.frames import let
from wayline.session import get_parallelism


def deduplicate_lines(df: DataFrame, *keys: str, **measures: str) -> DataFrame:
    """Return one row per `line` and `keys`, with the line's fingerprint as `line_id` and the aggregated `measures`.

    Many trips share the same few lines. Deduplicating them first, mostly map-side, makes the cost of a spatial join
    scale with the network rather than the timetable, and reduces skew from busy routes.
    """
    aggregates = [
        F.expr(f"{sql} AS {name}")
        for name, sql in {"line": "first(line)", **measures}.items()
    ]
    deduplicated = (
        let(df, line_id=fingerprint_sql("line"))
        .groupBy("line_id", *keys)
        .agg(*aggregates)
    )
    return deduplicated.repartition(get_parallelism(df.sparkSession), "line_id")
