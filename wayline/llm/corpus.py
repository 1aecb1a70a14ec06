"""Helpers for keying documents and joining text operator results back to the input rows.

A corpus is any DataFrame with `doc_id` and `text`. IDs may be null or duplicated: the join key `doc` combines the ID
with a hash of the text, so each row gets the results for its own text and duplicate rows get identical results.
Input columns are packed into one struct to avoid name collisions with intermediate columns.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WHITESPACE = r"\x20\x09-\x0D"

# Cast up front to match the type read back from Parquet. Casting inside a join would add a shuffle.
_DOC_KEY_SQL = "CAST(struct(doc_id, xxhash64(text)) AS struct<doc_id: bigint, version: bigint>) AS doc"


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def sanitize_text(column: str) -> Column:
    """Return the column as `text`, converting nulls to empty strings and invalid UTF-8 to replacement characters."""
    return F.expr(f"make_valid_utf8(coalesce({column}, '')) AS text")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def select_texts(docs: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Select the `doc` key, the sanitised `text` and any extra columns."""
    return docs.select(F.expr(_DOC_KEY_SQL), sanitize_text("text"), *extra_cols)


def pack_rows(docs: DataFrame) -> DataFrame:
    """Pack all input columns into a `row` struct alongside the `doc` key."""
    return docs.selectExpr(_DOC_KEY_SQL, "struct(*) AS row")


def join_findings(docs: DataFrame, findings: DataFrame | None = None) -> DataFrame:
    """Pack the rows, left-join `findings` on `doc` if provided, and add the sanitised `text`."""
    packed_df = (
        pack_rows(docs)
        if findings is None
        else pack_rows(docs).join(findings, "doc", "left")
    )
    return packed_df.select("*", sanitize_text("row.text"))


def unpack_rows(packed_df: DataFrame, **result_cols: str | Column) -> DataFrame:
    """Restore the input columns and append the result columns, replacing any input column with the same name."""
    row = F.col("row")
    for name, value in result_cols.items():
        row = row.withField(name, F.expr(value) if isinstance(value, str) else value)
    return packed_df.select(row.alias("row")).select("row.*")


def deduplicate_packed_rows(packed_df: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate packed rows by `doc` and `keys`, keeping the row whose non-text columns sort first as JSON."""
    tiebreaker = F.to_json(F.col("row").withField("text", F.lit("")))
    window = Window.partitionBy("doc", *keys).orderBy(tiebreaker)
    return (
        packed_df.withColumn("copy", F.row_number().over(window))
        .filter("copy = 1")
        .drop("copy")
    )
