"""Helpers for building small test corpora. All texts passed to them are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "doc",
    "row",
    "version",
    "copy",
    "count",
    "size",
    "start",
    "lines",
    "high",
    "part",
    "found",
    "odd.name",
)


def table(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(3)


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS)
    )


def make_corpus_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a corpus from (doc_id, text[, source]) tuples and add the conflicting columns."""
    return with_conflicting_columns(
        table(spark, "doc_id long, text string, source string", rows)
    )


def keeps_clutter(rows: list) -> bool:
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)


def random_words(rng: random.Random, n: int) -> list[str]:
    return [
        "".join(rng.choices("abcdefghiklmnoprstuéß", k=rng.randint(3, 8)))
        for _ in range(n)
    ]


def random_sentences(
    rng: random.Random, n_sentences: int, words_per_sentence: int = 8
) -> str:
    return " ".join(
        " ".join(random_words(rng, words_per_sentence)) + "."
        for _ in range(n_sentences)
    )


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text)


def read_parquet_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def sort_rows(rows) -> list[tuple]:
    """Sort rows with nulls last, matching the order of `collect_sorted_rows`."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
