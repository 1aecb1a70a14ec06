"""Group Parquet files by schema. Spark's reader either applies one file's schema to all files or merges the schemas."""

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from wayline.sources import files

SMALL_FILE_BYTES = 2**22

_MAX_CONCURRENT_FOOTER_READS = 16


def group_files_by_schema(spark: SparkSession, path: str) -> list[list[str]]:
    """List the files at a path recursively, grouped by schema.

    A recorder that saves every poll produces many small files, so those are read on the executors. Tasks can only
    fetch whole files, so the driver reads the footers of larger files through the session's file system.
    """
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    small_files = files_df.filter(f"length <= {SMALL_FILE_BYTES}").groupBy(
        _read_footer_schemas("content").alias("schema")
    )
    paths_by_schema = defaultdict(
        list, small_files.agg(F.collect_list("path")).collect()
    )
    if None in paths_by_schema:
        raise ValueError(f"{min(paths_by_schema[None])} is no Parquet file")
    large_paths = [
        row.path
        for row in files_df.filter(f"length > {SMALL_FILE_BYTES}")
        .select("path")
        .collect()
    ]
    with ThreadPoolExecutor(_MAX_CONCURRENT_FOOTER_READS) as pool:
        for file, schema in zip(
            large_paths,
            pool.map(lambda file: files.parquet_schema(spark, file), large_paths),
        ):
            paths_by_schema[schema].append(file)
    if sum(map(len, paths_by_schema.values())) < len(files_df.inputFiles()):
        raise ValueError(f"{path} holds a file of no bytes, which is no Parquet file")
    return sorted(map(sorted, paths_by_schema.values()))


@F.arrow_udf(StringType())
def _read_footer_schemas(contents: pa.Array) -> pa.Array:
    """Return each file's schema as a string, or null if it has no readable footer."""

    def try_read_schema(content: pa.Scalar) -> str | None:
        try:
            schema = pq.read_schema(pa.BufferReader(content.as_buffer()))
        except (pa.ArrowInvalid, OSError):
            return None
        return str(pa.struct(list(schema)))

    return pa.array(list(map(try_read_schema, contents)), pa.string())
