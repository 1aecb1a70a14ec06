import random
from collections import defaultdict

import duckdb
import numpy as np
import pytest

from tests import compare
from tests.llm.samples import (
    ascii_lower,
    make_corpus_df,
    sort_rows,
    keeps_clutter,
    random_sentences,
    table,
)
from tests.samples import collect_sorted_rows
from wayline.llm import jobs
from wayline.llm.cuckoo import CuckooFilter, ShardedFilter
from wayline.llm.lines import LineIndex, dedup_lines

FOOTER = "Subscribe to our made-up newsletter"
RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def reference_line_dedup(rows):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    duplicates = {
        k: ids for k, ids in doc_ids_by_line.items() if len(k) >= 20 and len(ids) >= 3
    }
    canonical_doc_ids = {k: max(ids - {None}) for k, ids in duplicates.items()}
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_doc_ids.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def test_cuckoo_filter_supports_deletes_with_low_false_positive_rate():
    members, non_members = np.random.default_rng(1).integers(
        -(2**63), 2**63, (2, 60_000)
    )
    cuckoo = CuckooFilter.of(members[:45_000])
    assert cuckoo.insert(members[45_000:]) and cuckoo.contains(members).all()
    assert cuckoo.contains(non_members).mean() < 3e-4
    cuckoo.delete(members[::2])
    assert (
        cuckoo.contains(members[1::2]).all()
        and cuckoo.contains(members[::2]).mean() < 3e-4
    )
    cuckoo.delete(members[1::2])
    assert not cuckoo.table.any()


def test_colliding_keys_are_deleted_independently():
    colliding_keys = np.array([7, 7 + 2**62])
    cuckoo = CuckooFilter.of(colliding_keys)
    cuckoo.delete(colliding_keys[:1])
    assert cuckoo.contains(colliding_keys[1:]).all()


def test_overflowing_shards_are_rebuilt_from_exact_key_set(spark):
    keys_df = spark.range(3000).selectExpr(
        "id", "xxhash64(id) AS high", "xxhash64(-id, 1) AS low"
    )
    changes_df = keys_df.filter("id < 50 OR id BETWEEN 100 AND 1999").selectExpr(
        "high", "low", "id >= 100 AS added"
    )
    updated_filter = ShardedFilter.of(keys_df.filter("id < 100")).updated(
        changes_df, keys_df.filter("id BETWEEN 50 AND 1999")
    )
    matched_ids = {row.id for row in updated_filter.screen(keys_df).collect()}
    assert matched_ids >= set(range(50, 2000)) and len(matched_ids) < 1955


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0])
def test_line_dedup_matches_brute_force(spark, broadcast_bytes):
    min_length_line = "é" * 20
    short_line = "é" * 19
    uppercase_line = "É" * 20
    rows = [
        (1, f"{FOOTER}\nown line\n{FOOTER}\n"),
        (2, f" \t{FOOTER.upper()}\r\n{min_length_line}\n{short_line}\n {FOOTER}"),
        (3, f"{min_length_line}\n{short_line}\n{uppercase_line}"),
        *[(4, f"{min_length_line}\n{short_line}\nonly in a row that comes three times")]
        * 3,
        (4, FOOTER),
        (9, f"{FOOTER}\n{FOOTER}"),
        (5, None),
        (6, ""),
        (7, "\n\n"),
        (None, f"first\n{FOOTER}"),
        (8, "\n".join([FOOTER, "x" * 50] * 20_000)),
    ]
    docs_df = make_corpus_df(spark, rows)
    deduped_rows = LineIndex.of(docs_df).dedup(docs_df, broadcast_bytes).collect()
    assert sort_rows(
        tuple(row[name] for name in RESULT_COLUMNS) for row in deduped_rows
    ) == sort_rows(reference_line_dedup(rows))
    assert keeps_clutter(deduped_rows)


def test_incremental_index_updates_match_full_rebuild(spark, tmp_path):
    rng = random.Random(2)
    lines = [random_sentences(rng, 1) for _ in range(60)]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=6))) for doc_id in [None, *range(39)]
    ]
    deleted_ids = {None, 3, *range(25, 39), 1000}
    remaining_rows = [row for row in rows if row[0] not in deleted_ids]

    full_index = LineIndex.of(make_corpus_df(spark, rows[:20])).insert(
        make_corpus_df(spark, rows[15:])
    )
    assert collect_sorted_rows(
        full_index.dedup(make_corpus_df(spark, rows)), *RESULT_COLUMNS
    ) == sort_rows(reference_line_dedup(rows))
    full_index.save(str(tmp_path))
    pruned_index = LineIndex.load(spark, str(tmp_path)).delete(
        table(spark, "doc_id long", [(i,) for i in deleted_ids] * 2)
    )
    assert collect_sorted_rows(
        pruned_index.dedup(make_corpus_df(spark, remaining_rows)), *RESULT_COLUMNS
    ) == sort_rows(reference_line_dedup(remaining_rows))
    assert collect_sorted_rows(pruned_index.counts) == collect_sorted_rows(
        LineIndex.of(make_corpus_df(spark, remaining_rows)).counts
    )
    n_tags = sum(
        np.count_nonzero(CuckooFilter(row.slots).table)
        for row in pruned_index.repeated.shards.collect()
    )
    assert n_tags == pruned_index.counts.filter("n_docs >= 3").count()


def test_empty_index_supports_inserts(spark):
    rows = [(doc_id, FOOTER) for doc_id in range(3)]
    assert collect_sorted_rows(dedup_lines(make_corpus_df(spark, []))) == []
    index = LineIndex.of(make_corpus_df(spark, [])).insert(make_corpus_df(spark, rows))
    assert collect_sorted_rows(
        index.dedup(make_corpus_df(spark, rows)), "doc_id", "text"
    ) == [(0, ""), (1, ""), (2, FOOTER)]


def test_line_dedup_report_matches_sql(spark, town):
    connection = duckdb.connect()
    connection.read_parquet(f"{town}/documents.parquet").create_view("documents")
    compare.assert_same_rows(
        jobs.line_dedup(spark, town).toArrow(),
        connection.sql(jobs.LINE_DEDUP_SQL).to_arrow_table(),
    )
