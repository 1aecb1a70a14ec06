"""Joins between a large, arbitrarily skewed DataFrame and a lookup table with few rows per key.

Join keys use null-safe equality, and `how` is 'inner', 'left', 'semi' or 'anti'.
"""

import math
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wayline.operators.frames import null_safe_join
from wayline.operators.runs import get_max_chunk_rows
from wayline.session import get_broadcast_threshold, get_shuffle_partitions
from wayline.sources.scratch import stage, get_staged_bytes

BROADCAST_BYTES = 2**20

# Any key outside the N most frequent holds less than 1/N of the rows.
_MAX_SKEWED_KEYS = 10_000
_SALTS_PER_TASK = 4
_TABLE_BYTES_PER_SLOT = 2**23


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Stage the lookup table and use a broadcast join if it fits in `BROADCAST_BYTES`, otherwise `salted_join`."""
    lookup_df = stage(lookup_df)
    if get_staged_bytes(lookup_df) <= BROADCAST_BYTES:
        return null_safe_join(df, F.broadcast(lookup_df), keys, how)
    return salted_join(df, lookup_df, keys, how)


def staged_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a staged lookup table, falling back to `salted_join` if it exceeds Spark's broadcast threshold."""
    if get_staged_bytes(lookup_df) <= get_broadcast_threshold(df.sparkSession):
        return null_safe_join(df, lookup_df, keys, how)
    return salted_join(df, lookup_df, keys, how)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join, salting skewed keys to spread them across tasks. Detecting skew requires a pass over `df`."""
    spark = df.sparkSession
    key_hash = F.xxhash64(*keys)
    counts = (
        df.groupBy(key_hash.alias("_key"))
        .count()
        .where(f"count > {get_max_chunk_rows(spark)}")
    )
    salt_count_sql = f"int(least(ceil(count / {get_max_chunk_rows(spark)}), {_SALTS_PER_TASK * get_shuffle_partitions(spark)})) AS _salts"
    skewed_keys = (
        counts.orderBy(F.desc("count"))
        .limit(_MAX_SKEWED_KEYS)
        .selectExpr("_key", salt_count_sql)
        .toArrow()
    )
    if not skewed_keys.num_rows:
        return null_safe_join(df, lookup_df.hint("merge"), keys, how)

    def add_salt(input_df: DataFrame, salt_sql: str) -> DataFrame:
        with_salt_counts = input_df.withColumn("_key", key_hash).join(
            F.broadcast(spark.createDataFrame(skewed_keys)), "_key", "left"
        )
        return with_salt_counts.withColumn("_salt", F.expr(salt_sql)).drop(
            "_key", "_salts"
        )

    salted_df = add_salt(df, "spark_partition_id() % coalesce(_salts, 1)")
    replicated_df = add_salt(lookup_df, "explode(sequence(0, coalesce(_salts, 1) - 1))")
    return null_safe_join(
        salted_df, replicated_df.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")


def salted_cogroup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `func` to about one chunk of `df` at a time, along with a superset of the matching `lookup_df` rows.

    Both inputs must be staged. A wide lookup row is replicated once per chunk, whereas a join would repeat it for every
    match. Small groups are batched into one call, and skewed keys are split into as many chunks as needed.
    """
    spark = df.sparkSession
    chunk_rows = get_max_chunk_rows(df.sparkSession)
    counts = df.groupBy(*keys).count().where(f"count > {chunk_rows}")
    skewed_keys = stage(
        counts.selectExpr(*keys, f"int(ceil(count / {chunk_rows})) AS _pieces")
    )
    n_buckets = math.ceil(
        max(
            df.count() / chunk_rows,
            get_staged_bytes(lookup_df) / _TABLE_BYTES_PER_SLOT,
            get_shuffle_partitions(spark),
        )
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_bucket(batch: pa.Table, lookup_batch: pa.Table) -> pa.Table:
        # Input timestamps are tagged with the session time zone, but output timestamps must be tagged UTC.
        return func(
            batch.drop_columns("_slot"), lookup_batch.drop_columns("_slot")
        ).cast(arrow_schema)

    def assign_buckets(input_df: DataFrame, salt_sql: str) -> DataFrame:
        with_salt = staged_join(input_df, skewed_keys, keys, "left").withColumn(
            "_piece", F.expr(salt_sql)
        )
        return with_salt.withColumn(
            "_slot", F.pmod(F.xxhash64(*keys, "_piece"), F.lit(n_buckets))
        )

    # A row's position in its staged file is stable across task retries and distinguishes duplicate rows.
    with_position_hash = df.withColumn(
        "_place", F.expr("xxhash64(_metadata.file_name, _metadata.row_index)")
    )
    salted_df = assign_buckets(
        with_position_hash, "int(pmod(_place, coalesce(_pieces, 1)))"
    ).select("_slot", *df.columns)
    replicated_df = assign_buckets(
        lookup_df, "explode(sequence(0, coalesce(_pieces, 1) - 1))"
    ).select("_slot", *lookup_df.columns)
    return (
        salted_df.groupBy("_slot")
        .cogroup(replicated_df.groupBy("_slot"))
        .applyInArrow(process_bucket, schema)
    )
