"""Global sorting and row numbering for tables of any size, without a single-partition window."""

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.session import get_shuffle_partitions
from wayline.sources.scratch import stage

# Spark pads part file numbers to five digits, so file name order matches partition order only up to this limit.
_MAX_FILES = 100_000


def sort_globally(df: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Range-partition and sort the rows so that the output files are globally sorted when read in name order.

    Ties are split by source partition ID, which spreads even a heavily skewed value across many tasks.
    """
    n_files = min(get_shuffle_partitions(df.sparkSession), _MAX_FILES)
    partitioned = df.withColumn("_source", F.spark_partition_id()).repartitionByRange(
        n_files, *sort_cols, "_source"
    )
    return partitioned.drop("_source").sortWithinPartitions(*sort_cols)


def with_row_numbers(parquet_df: DataFrame) -> DataFrame:
    """Add a one-based `row_no` to rows read from a Parquet directory, in file name order.

    Avoids shuffling the rows by collecting per-file counts and joining them back as cumulative offsets.
    """
    indexed = parquet_df.selectExpr(
        "_metadata.file_name AS _file", "_metadata.row_index AS _index", "*"
    )
    file_counts = indexed.groupBy("_file").count().toArrow().sort_by("_file")
    preceding_counts = pc.subtract(
        pc.cumulative_sum(file_counts["count"]), file_counts["count"]
    )
    offsets = parquet_df.sparkSession.createDataFrame(
        pa.table({"_file": file_counts["_file"], "_before": preceding_counts})
    )
    return indexed.join(offsets, "_file").selectExpr(
        "_before + _index + 1 AS row_no", *parquet_df.columns
    )


def sort_and_number_rows(df: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Add a consecutive, one-based `row_no` ordered by `sort_cols`."""
    return with_row_numbers(stage(df.orderBy(*sort_cols)))
