import itertools
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.samples import (
    make_corpus_df,
    keeps_clutter,
    random_sentences,
    read_parquet_rows,
    table,
    random_words,
)
from tests.samples import collect_sorted_rows
from wayline.llm import decontamination, jobs
from wayline.llm.decontamination import (
    score_contamination,
    decontaminate,
    find_leaks,
    smith_waterman,
)


def best_alignment_score(item, passage):
    row, best_score = [0] * (len(passage) + 1), 0
    for item_word in item:
        prev_row, row = row, [0]
        for j, passage_word in enumerate(passage):
            row.append(
                max(
                    0,
                    prev_row[j] + (2 if item_word == passage_word else -1),
                    prev_row[j + 1] - 1,
                    row[j] - 1,
                )
            )
        best_score = max(best_score, *row)
    return best_score


def make_benchmark_df(spark, rows):
    return table(spark, "item_id long, text string", rows)


def apply_random_edits(rng, item, rate):
    edit_ops = (
        lambda word: [word],
        lambda word: [],
        lambda word: random_words(rng, 1),
        lambda word: [word, "also"],
    )
    return [
        token
        for word in item
        for token in rng.choices(edit_ops, (3 - 3 * rate, rate, rate, rate))[0](word)
    ]


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=12),
    st.lists(st.integers(0, 3), min_size=1, max_size=30),
)
def test_smith_waterman_matches_reference(item, passage):
    score, start, end = smith_waterman(
        np.array(item), np.ones(len(item), bool), np.array(passage), -12, 30
    )
    assert (
        score
        == best_alignment_score(item, passage)
        == best_alignment_score(item, passage[start:end])
    )


@pytest.mark.parametrize("bitmap_bits", [2**28, 64])
def test_edited_copy_scores_match_all_pairs_alignment(spark, monkeypatch, bitmap_bits):
    monkeypatch.setattr(decontamination, "_MOST_BITS", bitmap_bits)
    rng = random.Random(1)
    items = [random_words(rng, n) for n in (15, 30, 60)]

    copies = [
        apply_random_edits(rng, item, rate)
        for item in items
        for rate in (0, 0.1, 0.2, 0.3, 0.9)
    ] + [items[2][:10]]
    docs = [
        random_words(rng, rng.randrange(300)) + copy + random_words(rng, 50)
        for copy in copies
    ]
    pairs = itertools.product(enumerate(docs), enumerate(items))
    scores = {
        (d, i): best_alignment_score(item, doc) / (2 * len(item))
        for (d, doc), (i, item) in pairs
    }
    leaks_df = find_leaks(
        make_corpus_df(spark, list(enumerate(map(" ".join, docs)))),
        make_benchmark_df(spark, list(enumerate(map(", ".join, items)))),
    )
    expected = sorted((*pair, score) for pair, score in scores.items() if score >= 0.45)
    assert (
        collect_sorted_rows(leaks_df, "doc_id", "item_id", "score") == expected
        and len(expected) >= 12
    )


def test_handles_null_empty_duplicate_and_long_rows(spark):
    rng = random.Random(2)
    item, null_id_item, long_item = (
        " ".join(random_words(rng, n)) for n in (20, 20, 1000)
    )
    prefix = random_sentences(rng, 20_000)
    edge_case_items = [
        (7, item),
        (7, item),
        (8, item),
        (None, null_id_item),
        (1, None),
        (2, "two words"),
        (3, long_item),
    ]
    benchmark_df = make_benchmark_df(spark, edge_case_items)
    rows = [*[(1, item)] * 2, (1, "two words"), (2, None), (3, "")]
    rows += [
        (4, f"{prefix} {item}"),
        (5, " ".join(long_item.split()[-250:])),
        (None, null_id_item),
    ]
    scores_df = score_contamination(make_corpus_df(spark, rows), benchmark_df)
    assert collect_sorted_rows(
        scores_df, "doc_id", "contaminated", "n_items", "score", "item_id"
    ) == [
        (1, True, 1, 1, 2),
        *[(1, True, 2, 1, 7)] * 2,
        (2, False, 0, 0, None),
        (3, False, 0, 0, None),
        (4, True, 2, 1, 7),
        (5, True, 1, 0.25, 3),
        (None, True, 1, 1, None),
    ]
    clean_rows = decontaminate(make_corpus_df(spark, rows), benchmark_df).collect()
    assert {(row.doc_id, row.text) for row in clean_rows} == set(
        rows[3:5]
    ) and keeps_clutter(clean_rows)


def test_match_criteria_are_consistent_across_item_lengths(spark):
    rng = random.Random(4)
    items = [random_words(rng, n) for n in (128, 129, 256, 1280, 30)]
    edited_item = [
        word if position % 3 else "other" for position, word in enumerate(items[4], 1)
    ]
    copies = [
        items[0][:32],
        items[1][:32],
        items[2][72:184],
        items[3][640:768],
        edited_item,
        items[3],
    ]
    docs = [
        " ".join(random_words(rng, 200) + copy + random_words(rng, 200))
        for copy in copies
    ]
    leaks_df = find_leaks(
        make_corpus_df(spark, list(enumerate(docs))),
        make_benchmark_df(spark, list(enumerate(map(" ".join, items)))),
    )
    assert collect_sorted_rows(leaks_df, "doc_id", "item_id", "score") == [
        (2, 2, 112 / 256),
        (3, 3, 0.1),
        (4, 4, 31 / 60),
        (5, 3, 1),
    ]


def test_shared_instruction_does_not_generate_matches_or_candidates(spark, monkeypatch):
    def align_with_candidate_check(passages, candidates):
        assert all(len(items) < 5 for items in candidates)
        return original_aligned(passages, candidates)

    rng = random.Random(5)
    original_aligned = decontamination._aligned
    monkeypatch.setattr(decontamination, "_aligned", align_with_candidate_check)
    instruction = " ".join(random_words(rng, 14))
    questions = [" ".join(random_words(rng, 10)) for _ in range(199)] + ["lone"]
    texts = [
        f"{instruction} {questions[0]}",
        questions[1],
        f"{instruction} lone",
        "lone",
    ]
    texts += [
        f"{random_sentences(rng, 3)} {instruction} {random_sentences(rng, 3)}"
        for _ in range(200)
    ]
    benchmark_df = make_benchmark_df(
        spark,
        [(i, f"{instruction} {question}") for i, question in enumerate(questions)],
    )
    leaks_df = find_leaks(make_corpus_df(spark, list(enumerate(texts))), benchmark_df)
    assert collect_sorted_rows(leaks_df, "doc_id", "item_id", "score") == [
        (0, 0, 1),
        (1, 1, 1),
        (2, 199, 1),
    ]


def test_recall_stays_high_across_edit_rates(spark, town):
    rng = random.Random(6)
    benchmark_rows = read_parquet_rows(town, "benchmark", "item_id", "text")
    rows = read_parquet_rows(town, "documents", "doc_id", "text")
    expected_by_rate = {rate: set() for rate in (0.1, 0.2, 0.3, 0.4)}
    for (item_id, text), rate in itertools.product(benchmark_rows, expected_by_rate):
        item = re.findall(r"\w+", text.lower())
        rows.append(
            (-len(rows), " ".join(edited_item := apply_random_edits(rng, item, rate)))
        )
        if best_alignment_score(item, edited_item) / 2 >= max(
            0.45 * len(item), min(6, len(item))
        ):
            expected_by_rate[rate].add((rows[-1][0], item_id))
    detected = set(
        collect_sorted_rows(
            find_leaks(
                make_corpus_df(spark, rows), make_benchmark_df(spark, benchmark_rows)
            ),
            "doc_id",
            "item_id",
        )
    )
    assert (
        min(
            len(expected & detected) / len(expected)
            for expected in expected_by_rate.values()
        )
        >= 0.98
    )


def test_detects_item_present_in_every_document(spark):
    item = " ".join(random_words(random.Random(3), 20))
    leaks_df = find_leaks(
        make_corpus_df(spark, [(i, f"😀 {item}!") for i in range(200)]),
        make_benchmark_df(spark, [(1, item)]),
    )
    assert collect_sorted_rows(leaks_df) == [
        (i, 1, 1, 2, 2 + len(item)) for i in range(200)
    ]


def test_short_item_requires_full_match(spark):
    docs_df = make_corpus_df(
        spark,
        [(1, "Lima is the capital, they say."), (2, "Quiz: what is the capital city?")],
    )
    assert collect_sorted_rows(
        find_leaks(
            docs_df, make_benchmark_df(spark, [(7, "What is the capital city?")])
        )
    ) == [(2, 7, 1, 6, 30)]


def test_contamination_flags_match_substring_search(spark, town):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalize(text) for (text,) in read_parquet_rows(town, "benchmark", "text")
    ]
    texts = {
        doc_id: normalize(text)
        for doc_id, text in read_parquet_rows(town, "documents", "doc_id", "text")
    }
    expected = [
        (doc_id, any(item in text for item in items))
        for doc_id, text in sorted(texts.items())
    ]
    assert (
        collect_sorted_rows(
            jobs.benchmark_contamination(spark, town), "doc_id", "contaminated"
        )
        == expected
    )


def test_empty_corpus_or_benchmark_has_no_leaks(spark):
    assert collect_sorted_rows(
        score_contamination(
            make_corpus_df(spark, [(1, "a b c")]), make_benchmark_df(spark, [])
        ),
        "contaminated",
    ) == [(False,)]
    assert (
        collect_sorted_rows(
            find_leaks(
                make_corpus_df(spark, []), make_benchmark_df(spark, [(1, "a b c")])
            )
        )
        == []
    )
