"""File utilities for any Hadoop-compatible file system."""

import uuid
from collections.abc import Callable
from contextlib import closing

from pyspark.sql import SparkSession

MAX_UNCOMPRESSED_ROWS_CONF = "spark.wayline.plainRows"
DEFAULT_MAX_UNCOMPRESSED_ROWS = 1_000_000

# Parquet options for large tables of coordinates and text.
ZSTD_OPTIONS = {"compression": "zstd"}

_COPY_BUFFER_BYTES = 2**20


def get_text_write_options(spark: SparkSession, n_rows: int) -> dict[str, str]:
    """Return text writer options for `n_rows` positions, using gzip above the `MAX_UNCOMPRESSED_ROWS_CONF` limit."""
    within_limit = n_rows <= int(
        spark.conf.get(MAX_UNCOMPRESSED_ROWS_CONF, str(DEFAULT_MAX_UNCOMPRESSED_ROWS))
    )
    return (
        {}
        if within_limit
        else {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
    )


def resolve(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the recursive file count and total size in bytes of a path."""
    fs, hadoop_path = resolve(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(status.getPath().getName() for status in statuses)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = resolve(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    fs, hadoop_path = resolve(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_single_file(
    spark: SparkSession,
    path: str,
    write_parts: Callable[[str], None],
    head: str,
    tail: str = "",
    replace: bool = False,
) -> None:
    """Write a single file for tools that cannot read part files. Raise if it exists, unless `replace` is set.

    `write_parts` is given a temporary directory for tasks to write part files to. A file can have only one writer, so
    the driver then streams the parts into it in order, without parsing them or loading them into memory. Compressed
    parts are decompressed during the copy.
    """
    parts_dir = f"{path}.parts-{uuid.uuid4().hex}"
    fs, hadoop_path = resolve(spark, path)
    if not replace and fs.exists(hadoop_path):
        raise FileExistsError(path)
    try:
        write_parts(parts_dir)
        with closing(fs.create(hadoop_path, replace)) as target:
            target.write(head.encode())
            for name in (
                name for name in names(spark, parts_dir) if name.startswith("part-")
            ):
                with closing(_open_input_stream(spark, f"{parts_dir}/{name}")) as part:
                    spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(
                        part, target, _COPY_BUFFER_BYTES
                    )
            target.write(tail.encode())
    finally:
        fs.delete(resolve(spark, parts_dir)[1], True)


def _open_input_stream(spark: SparkSession, path: str):
    """Open a Hadoop input stream, decompressing it if the file extension matches a codec."""
    fs, hadoop_path = resolve(spark, path)
    codec_factory = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        spark._jsc.hadoopConfiguration()
    )
    codec = codec_factory.getCodec(hadoop_path)
    return (
        fs.open(hadoop_path)
        if codec is None
        else codec.createInputStream(fs.open(hadoop_path))
    )


def parquet_schema(spark: SparkSession, path: str) -> str:
    """Return the schema in a Parquet file's footer as a string."""
    parquet = spark._jvm.org.apache.parquet.hadoop
    input_file = parquet.util.HadoopInputFile.fromPath(
        resolve(spark, path)[1], spark._jsc.hadoopConfiguration()
    )
    reader = parquet.ParquetFileReader.open(input_file)
    try:
        return reader.getFileMetaData().getSchema().toString()
    finally:
        reader.close()
