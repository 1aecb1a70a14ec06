"""Shared DataFrame helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wayline.session import compute_task_count

PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def let(df: DataFrame, **columns: str | Column) -> DataFrame:
    """Add or replace columns in order, evaluating each exactly once per row.

    Catalyst inlines a plain projection into the filters and lambda bodies that use it, which would repeat
    parsing or sorting for every array element. It never inlines a generator's output.
    """
    for name, expr in columns.items():
        generator = (
            F.expr(f"explode(array({expr}))")
            if isinstance(expr, str)
            else F.explode(F.array(expr))
        )
        df = df.withColumn(name, generator)
    return df


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_other_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def repartition_by_key(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition by `keys`, scaling the partition count with the estimated `n_rows` to bound the data per task."""
    n_partitions = compute_task_count(df.sparkSession, n_rows)
    return (
        df.repartition(n_partitions, *keys)
        if n_partitions > 1
        else df.repartition(*keys)
    )


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can prune joins and unions with it."""
    return spark.sql(
        f"SELECT inline(CAST(array() AS array<{schema.simpleString()}>)) WHERE false"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def collect_sorted(element: str, order_by: str) -> Column:
    """Aggregate elements into an array sorted by `order_by`. Intended for small groups: one line, trip or block."""
    return F.expr(
        f"sort_array(collect_list(struct({order_by}, {element} AS _element)))._element"
    )


def min_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key in ascending `order_by` order, nulls last.

    Uses an aggregate rather than a window, so a skewed key is reduced to one row per task before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in keys]
    sort_key = ", ".join(f"({expr}) IS NULL, {expr}" for expr in order_by)
    min_row = F.expr(
        f"min_by(struct({', '.join(value_columns)}), struct({sort_key})) AS _row"
    )
    return (
        df.groupBy(*keys)
        .agg(min_row)
        .selectExpr(*(c if c in keys else f"_row.{c}" for c in df.columns))
    )


def collect_aggregates(df: DataFrame, **aggregates: str) -> dict:
    """Compute named aggregates over a whole DataFrame, usually a materialised one, and return them as a dict."""
    return (
        df.selectExpr(*(f"{sql} AS {name}" for name, sql in aggregates.items()))
        .first()
        .asDict()
    )
