"""Collect sorted groups of any size for sequential, row-by-row processing."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayline.operators.frames import (
    repartition_by_key,
    collect_aggregates,
    null_safe_join,
)
from wayline.session import get_broadcast_threshold, wide_shuffles
from wayline.sources.scratch import stage, get_staged_bytes

CHUNK_ROWS_CONF = "spark.wayline.pieceRows"
DEFAULT_CHUNK_ROWS = 25_000
_MAX_RANGES = 500_000
_BROADCAST_BYTES = 2**20


@dataclass(frozen=True)
class SortedGroups:
    """Groups stored as sorted `items` arrays of deduplicated rows, each with its occurrence count in `copies`.

    `whole` has one row per small group. `split` holds large groups as consecutive chunks with a zero-based
    `piece` index, or is None if there are none. To allow independent processing, each chunk includes
    the `previous` item, its `offset` (the number of preceding items) and the group's `total` item count.
    """

    keys: Sequence[str]
    whole: DataFrame
    split: DataFrame | None

    def pieces(self) -> DataFrame:
        return self.whole if self.split is None else self.whole.unionByName(self.split)


def get_max_chunk_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group to assign to a task."""
    return int(spark.conf.get(CHUNK_ROWS_CONF, str(DEFAULT_CHUNK_ROWS)))


def collect_sorted_groups(
    df: DataFrame,
    keys: Sequence[str],
    sort_cols: Sequence[str],
    sizes: DataFrame | None = None,
    derive: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> SortedGroups:
    """Sort each group by `sort_cols`, splitting large groups into chunks across tasks.

    Detecting large groups requires a pass over `df`. If it is expensive to compute, pass `sizes`: a subset of the
    key columns with an estimated `count`. `derive` adds fields to the items, which must be determined by the
    existing fields; for small groups it runs after the shuffle.
    """
    small_df, large_df, n_large_rows = split_by_group_size(
        df.select(*keys, *sort_cols), keys, sizes
    )
    small_df = derive(small_df)
    item_cols = [*sort_cols, *small_df.drop(*keys, *sort_cols).columns]
    chunks = (
        None
        if large_df is None
        else _chunk_large_groups(derive(large_df), keys, item_cols, n_large_rows)
    )
    return SortedGroups(keys, _collect_small_groups(small_df, keys, item_cols), chunks)


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], sizes: DataFrame | None = None
) -> tuple[DataFrame, DataFrame | None, int]:
    """Return the rows of groups that fit in one chunk (repartitioned by key), the rows of larger groups (or None), and
    the row count of those larger groups. See `collect_sorted_groups` for `sizes`."""
    sizes = df.groupBy(*keys).count() if sizes is None else sizes
    skewed_key_sql = f"if(count > {get_max_chunk_rows(df.sparkSession)}, struct({', '.join(sizes.drop('count').columns)}), NULL)"
    row_counts = stage(
        sizes.groupBy(F.expr(f"{skewed_key_sql} AS crowded")).agg(
            F.expr("sum(count) AS n")
        )
    )
    totals = collect_aggregates(
        row_counts,
        n_rows="coalesce(sum(n), 0)",
        n_large="sum(if(crowded IS NULL, NULL, n))",
    )
    if not totals["n_large"]:
        return repartition_by_key(df, totals["n_rows"], *keys), None, 0
    skewed_keys = _hint_build_side(
        row_counts.filter("crowded IS NOT NULL").select("crowded.*")
    )
    small_df, large_df = (
        null_safe_join(df, skewed_keys, skewed_keys.columns, how)
        for how in ("anti", "semi")
    )
    return (
        repartition_by_key(small_df, totals["n_rows"], *keys),
        large_df,
        totals["n_large"],
    )


def _hint_build_side(staged_df: DataFrame) -> DataFrame:
    """Hint a table with about one row per chunk as the hash join build side, so the other side is never sorted."""
    can_broadcast = get_staged_bytes(staged_df) <= max(
        _BROADCAST_BYTES, get_broadcast_threshold(staged_df.sparkSession)
    )
    return staged_df.hint("broadcast" if can_broadcast else "shuffle_hash")


def _deduplicate_with_counts(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(F.expr("count(*) AS copies"))


def _collect_sorted_items(sort_cols: Sequence[str]):
    return F.expr(
        f"sort_array(collect_list(struct({', '.join(sort_cols)}, copies))) AS items"
    )


def _collect_small_groups(
    df: DataFrame, keys: Sequence[str], sort_cols: Sequence[str]
) -> DataFrame:
    groups = (
        _deduplicate_with_counts(df)
        .groupBy(*keys)
        .agg(_collect_sorted_items(sort_cols))
    )
    return groups.selectExpr(
        "*",
        "0 AS piece",
        "get(items, -1) AS previous",
        "0L AS offset",
        "bigint(size(items)) AS total",
    )


def _chunk_large_groups(
    df: DataFrame, keys: Sequence[str], sort_cols: Sequence[str], n_rows: int
) -> DataFrame:
    n_partitions = min(
        math.ceil(n_rows / get_max_chunk_rows(df.sparkSession)), _MAX_RANGES
    )
    # Range boundaries are sampled, so stage the chunks to fix their boundaries before anything depends on them.
    partitioned = (
        _deduplicate_with_counts(df)
        .repartitionByRange(n_partitions, *keys, *sort_cols)
        .withColumn("range_no", F.spark_partition_id())
    )
    with wide_shuffles(df.sparkSession, n_rows):
        chunks = stage(
            partitioned.groupBy(*keys, "range_no").agg(_collect_sorted_items(sort_cols))
        )

    group_window = Window.partitionBy(*keys)
    ordered_window = group_window.orderBy("range_no")
    chunk_metadata = chunks.selectExpr(
        *keys, "range_no", "size(items) AS size", "element_at(items, -1) AS last"
    ).select(
        *keys,
        "range_no",
        (F.row_number().over(ordered_window) - 1).alias("piece"),
        F.lag("last").over(ordered_window).alias("previous"),
        (F.sum("size").over(ordered_window) - F.col("size")).alias("offset"),
        F.sum("size").over(group_window).alias("total"),
    )
    return null_safe_join(
        chunks, _hint_build_side(stage(chunk_metadata)), [*keys, "range_no"], "left"
    ).drop("range_no")
