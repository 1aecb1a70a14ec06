"""CSV I/O with headers that round-trips quotes, surrounding whitespace, line breaks, and null versus empty strings."""

import csv
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wayline.operators.frames import let
from wayline.sources import files
from wayline.sources.splits import SplitSyntax, find_odd_length_runs, read_pieces

_COMMON_OPTIONS = {"escape": '"', "timeZone": "UTC"}
# Use a null sentinel that never occurs in text, so only unquoted empty fields are read as null.
_READ_OPTIONS = _COMMON_OPTIONS | {"nullValue": "\ufffe"}
_WRITE_OPTIONS = _COMMON_OPTIONS | {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "partitionOverwriteMode": "static",
}

# A quote opens a quoted value only at the start of a field. Elsewhere, as in 5" pipe, it is a literal character.
_OPEN_QUOTED_VALUE_REGEX = r'"(?:[^"]++|"")*+'
_UNTERMINATED_LINE_REGEX = rf'\A(?:(?:{_OPEN_QUOTED_VALUE_REGEX}"[^,]*+|[^",][^,]*+)?+,)*+{_OPEN_QUOTED_VALUE_REGEX}\z'


def write_csv(
    df: DataFrame, path: str, apart_by: Sequence[str] = (), **options: str
) -> None:
    """Write a directory of CSV part files, each with a header, partitioned by the `apart_by` columns."""
    df.write.options(**_WRITE_OPTIONS, **options).partitionBy(*apart_by).csv(
        path, mode="overwrite", header=True
    )


def write_csv_file(df: DataFrame, path: str) -> None:
    """Write a single CSV file, overwriting any existing one."""
    header = ",".join(df.columns) + "\n"
    files.write_single_file(
        df.sparkSession,
        path,
        df.write.options(**_WRITE_OPTIONS).csv,
        header,
        replace=True,
    )


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the columns in `schema` by header name, ignoring extra columns and filling missing ones with null.

    Timestamps without an offset are read as UTC, and line endings may be any mix of CR, LF and CRLF. Large files are
    read in parallel, even if they contain multiline values.
    """
    target_schema = StructType.fromDDL(schema)
    lines_df = spark.read.text(path)
    first_line = lines_df.first()
    header = (
        next(csv.reader([first_line.value.lstrip("\ufeff")]))
        if first_line
        else target_schema.names
    )
    header = [name.strip('" ') for name in header]
    placeholders = (
        StructField(f"_ignored_{i}", StringType()) for i in range(len(header))
    )
    file_schema = StructType(
        [
            target_schema[c] if c in target_schema.names else next(placeholders)
            for c in header
        ]
    )
    if lines_df.filter(
        F.col("value").contains('"') & F.col("value").rlike(_UNTERMINATED_LINE_REGEX)
    ).isEmpty():
        df = spark.read.options(**_READ_OPTIONS).csv(path, file_schema, header=True)
    else:
        pieces_df = read_pieces(spark, path, SplitSyntax("\n", _scan_chunk)).filter(
            "piece_no > 0"
        )
        records_df = pieces_df.selectExpr("substr(text, 2) AS record").filter(
            r"record RLIKE r'[^\x00-\x20]'"
        )
        df = let(
            records_df, record=F.from_csv("record", file_schema.toDDL(), _READ_OPTIONS)
        ).select("record.*")
    missing = {
        field.name: F.lit(None).cast(field.dataType)
        for field in target_schema
        if field.name not in header
    }
    return df.withColumns(missing).select(target_schema.names)


def _scan_chunk(data: np.ndarray, quoted: bool) -> tuple[bool, np.ndarray, np.ndarray]:
    """Scan a CSV chunk for unquoted line breaks. See `SplitSyntax` for the return value.

    An odd-length run of quotes toggles the quote state at the start of a field, and resets it to unquoted elsewhere.
    """
    run_starts, _ = find_odd_length_runs(data, '"')
    at_field_start = (run_starts == 0) | np.isin(data[run_starts - 1], list(b",\r\n"))
    run_numbers = np.arange(1, len(run_starts) + 1)
    last_reset = np.maximum.accumulate(
        np.where(at_field_start, -int(quoted), run_numbers)
    )
    in_quotes = np.append(quoted, (run_numbers - last_reset) % 2 == 1)
    line_breaks = np.flatnonzero((data == ord("\n")) | (data == ord("\r")))
    line_breaks = line_breaks[~in_quotes[run_starts.searchsorted(line_breaks)]]
    return in_quotes[-1], line_breaks, np.zeros_like(line_breaks)


def cast_to_schema(raw_df: DataFrame, schema: str) -> DataFrame:
    """Cast string columns to `schema` and add `unreadable`: the values that failed to cast as JSON, or null if none."""
    target_schema = StructType.fromDDL(schema)
    casts = {
        field.name: F.col(field.name).try_cast(field.dataType)
        for field in target_schema
    }
    non_string_cols = [
        field.name for field in target_schema if field.dataType != StringType()
    ]
    errors = [
        F.when(casts[name].isNull() & (F.trim(name) != ""), F.col(name)).alias(name)
        for name in non_string_cols
    ]
    errors_json = (
        F.when(F.coalesce(*errors).isNotNull(), F.to_json(F.struct(*errors)))
        if errors
        else F.lit(None)
    )
    return raw_df.withColumns(casts | {"unreadable": errors_json.cast("string")})
