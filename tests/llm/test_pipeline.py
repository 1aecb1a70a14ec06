import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.samples import (
    with_conflicting_columns,
    sort_rows,
    keeps_clutter,
    random_sentences,
    split_on_whitespace,
    read_parquet_rows,
    table,
)
from tests.llm.test_lines import reference_line_dedup
from tests.llm.test_simhash import brute_force_clusters

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(spark, town, tmp_path):
    mixed_rows = corpus_pipeline.run(spark, town, output=str(tmp_path)).collect()
    documents = read_parquet_rows(town, "documents", "doc_id", "text")
    labels = read_parquet_rows(town, "labels", "doc_id", "toxic")
    stage_names = [name for name, _ in corpus_pipeline.STAGES[:-1]]
    non_toxic, line_deduped, near_deduped, decontaminated = (
        read_parquet_rows(tmp_path, name, "doc_id", "text") for name in stage_names
    )

    retention_counts = Counter(
        (toxic, doc_id in dict(non_toxic)) for doc_id, toxic in labels
    )
    assert (
        set(non_toxic) < set(documents)
        and retention_counts[1, False] > 2 * retention_counts[1, True]
        and retention_counts[0, False] <= 3
    )
    assert sort_rows(line_deduped) == sort_rows(
        row[:2] for row in reference_line_dedup(non_toxic)
    )
    assert all(
        len(text) == n_chars
        for text, n_chars in read_parquet_rows(
            tmp_path, "line_dedup", "text", "n_chars"
        )
    )
    canonical_ids = {
        component for _, _, component in brute_force_clusters(line_deduped)
    }
    assert sorted(near_deduped) == sorted(
        row for row in line_deduped if row[0] in canonical_ids
    )

    benchmark_items = [
        " ".join(text.split())
        for (text,) in read_parquet_rows(town, "benchmark", "text")
    ]
    contaminated = {
        row
        for row in near_deduped
        if any(item in " ".join(row[1].split()) for item in benchmark_items)
    }
    assert (
        contaminated
        and set(decontaminated) <= set(near_deduped) - contaminated
        and len(decontaminated) > 0.95 * len(near_deduped)
    )
    assert {row.doc_id for row in mixed_rows} <= dict(decontaminated).keys()
    n_words = sum(len(split_on_whitespace(text)) for _, text in decontaminated)
    assert sum(
        len(split_on_whitespace(row.text)) for row in mixed_rows
    ) == pytest.approx(1.5 * n_words, rel=0.005)


def test_every_stage_handles_edge_case_rows(spark, tiny_town, tmp_path):
    rng = random.Random(1)
    long_text, short_text = (
        random_sentences(rng, n).translate(str.maketrans("aeiou", "01234"))
        for n in (20_000, 9)
    )
    rows = [
        (1, None),
        (2, ""),
        *[(3, short_text, "en", "a", None)] * 2,
        (None, long_text, None, None, 7),
    ]
    docs_df = with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows))
    stage_outputs = []
    input_dtypes = docs_df.dtypes
    for name, apply in corpus_pipeline.STAGES:
        apply(spark, docs_df, tiny_town).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        assert docs_df.dtypes[: len(input_dtypes)] == input_dtypes and (
            docs_df.dtypes == input_dtypes or name == "source_mixing"
        )
        stage_outputs.append(docs_df.collect())
    assert all(map(keeps_clutter, stage_outputs))
    rows_by_stage = [
        sort_rows((row.doc_id, row.text, row.n_chars) for row in output)
        for output in stage_outputs[:-1]
    ]
    assert (
        rows_by_stage[0]
        == rows_by_stage[1]
        == [
            (1, None, None),
            (2, "", None),
            *[(3, short_text, None)] * 2,
            (None, long_text, 7),
        ]
    )
    assert (
        rows_by_stage[2]
        == rows_by_stage[3]
        == [(1, None, None), (3, short_text, None), (None, long_text, 7)]
    )
    assert {row.doc_id for row in stage_outputs[4]} == {3, None}


@pytest.mark.parametrize("apply", dict(corpus_pipeline.STAGES).values())
def test_empty_corpus_returns_no_rows(spark, tiny_town, apply):
    assert apply(spark, table(spark, DOCUMENTS_SCHEMA, []), tiny_town).collect() == []
