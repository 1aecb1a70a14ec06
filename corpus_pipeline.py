"""Build a training mix: toxicity filtering, line dedup, near-duplicate removal, decontamination and source mixing.

Each stage takes the Spark session, the previous stage's output, and the data directory with `labels` and `benchmark`.
All but the last preserve the input columns, including extra ones. Null and empty texts pass through the first two
stages unchanged, count as near duplicates of each other, and add nothing to the mix. Duplicate rows are collapsed in
the near-duplicate stage, texts are never truncated on read, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.llm import corpus
from wayline.llm.decontamination import decontaminate
from wayline.llm.jobs import build_standard_mix, train_toxicity_model
from wayline.llm.lines import dedup_lines
from wayline.llm.simhash import drop_near_duplicates
from wayline.sources.scratch import temporary_stages
from wayline.sources.store import Store


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity model on the `labels` table and drop the documents it flags."""
    return train_toxicity_model(docs, corpus.read(spark, sf_dir, "labels")).drop_toxic(
        docs
    )


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines shared by three or more documents. Update `n_chars`, if present, where the text changes."""
    deduped_df = dedup_lines(
        docs.select(
            "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
        )
    )
    overrides = (
        {"n_chars": "IF(n_dropped > 0, length(text), row.n_chars)"}
        if "n_chars" in docs.columns
        else {}
    )
    return corpus.unpack_rows(deduped_df, text="text", **overrides)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster linked by a SimHash Hamming distance of at most three."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a verbatim or edited item from the `benchmark` table."""
    return decontaminate(docs, corpus.read(spark, sf_dir, "benchmark"))


def mixed_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mix: one row per document passage in a selected block, with its shard and position.

    Overwrites any existing `shard`, `block`, `slot`, `epoch`, `first_token`, `n_tokens` and `n_chars` columns.
    """
    return (
        build_standard_mix(docs)
        .passages(docs)
        .withColumn("n_chars", F.length("text").cast("long"))
    )


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_repeated_lines),
    ("simhash_near_dedup", without_near_duplicates),
    ("decontamination", without_benchmark_leaks),
    ("source_mixing", mixed_to_weights),
]


def run(spark: SparkSession, sf_dir: str, *, output: str | None = None) -> DataFrame:
    """Run all stages on `documents`, writing each result to the new directory `output` and reading it back."""
    store = Store(spark, output)
    docs = corpus.read(spark, sf_dir)
    for stage_name, stage_fn in STAGES:
        with temporary_stages():
            stage_fn(spark, docs, sf_dir).write.parquet(store.table_path(stage_name))
        docs = store.read(stage_name)
    return docs
