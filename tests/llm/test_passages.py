import random
import re

from tests.llm.samples import (
    make_corpus_df,
    keeps_clutter,
    random_sentences,
    read_parquet_rows,
    random_words,
)
from tests.samples import collect_sorted_rows
from wayline.llm import jobs
from wayline.llm.passages import dedup_passages


def expected_kept_words(rows, min_sentences, min_words, long_passage_words=40):
    """Deduplicate by brute force, checking every qualifying window of up to 25 sentences, not just the shortest."""
    seen = set()
    for doc_id, text in sorted(rows):
        parts = (
            tuple(re.findall(r"[^\W_]+", part.lower()))
            for part in re.split(r"[.!?]\s|\n", text)
        )
        sentences, duplicate_indices = [part for part in parts if part], set()
        for start in range(len(sentences)):
            for end in range(start + 1, min(start + 25, len(sentences)) + 1):
                window = sum(sentences[start:end], ())
                if end - start < min_sentences and len(window) < long_passage_words:
                    continue
                if len(window) >= min_words and window in seen:
                    duplicate_indices.update(range(start, end))
                seen.add(window)
        yield doc_id, [
            word
            for i, sentence in enumerate(sentences)
            if i not in duplicate_indices
            for word in sentence
        ]


def collect_remaining_words(result_df):
    return [
        (doc_id, re.findall(r"[^\W_]+", text.lower()))
        for doc_id, text in collect_sorted_rows(result_df, "doc_id", "text")
    ]


def test_shortest_window_dedup_matches_brute_force(spark):
    rng = random.Random(1)
    sentence_pool = [" ".join(random_words(rng, length)) for length in (1, 1, 2, 5, 9)]
    terminators = [". ", "! ", "\n"]
    rows = [
        (
            i,
            "".join(
                rng.choice(sentence_pool) + rng.choice(terminators) for _ in range(12)
            ),
        )
        for i in range(40)
    ]
    deduped_df = dedup_passages(
        make_corpus_df(spark, rows[::-1]), min_sentences=3, min_words=10
    )
    assert collect_remaining_words(deduped_df) == list(expected_kept_words(rows, 3, 10))


def test_passage_dedup_job_matches_brute_force(spark, tiny_town):
    rows = read_parquet_rows(tiny_town, "documents", "doc_id", "text")
    assert collect_remaining_words(jobs.passage_dedup(spark, tiny_town)) == list(
        expected_kept_words(rows, 2, 20)
    )


def test_keeps_first_occurrence_and_handles_edge_cases(spark):
    rng = random.Random(2)
    passage = random_sentences(rng, 4)
    null_id_passage = random_sentences(rng, 3)
    repeated_passage = random_sentences(rng, 3)
    long_text = random_sentences(rng, 20_000)
    cases = [
        *[(1, f"Start. {passage}", f"Start. {passage}")] * 2,
        (
            2,
            f"Héllo 😀. {passage.replace('a', 'A').replace('.', '!')}\nBye.",
            "Héllo 😀. \nBye.",
        ),
        (3, f"{passage}\nNext line", "Next line"),
        (3, passage, ""),
        (
            4,
            f"{repeated_passage} Pause. {repeated_passage}",
            f"{repeated_passage} Pause. ",
        ),
        (None, null_id_passage, null_id_passage),
        (-1, null_id_passage, ""),
        *(
            (doc_id, text, text)
            for doc_id, text in enumerate(
                ["Yes. No. Why?", "Yes. No. Why?", None, "", "..."], 5
            )
        ),
        (10, f"{long_text} {passage}", f"{long_text} "),
    ]
    actual = dedup_passages(
        make_corpus_df(spark, [case[:2] for case in cases])
    ).collect()
    assert sorted(((row.doc_id, row.text) for row in actual), key=str) == sorted(
        (case[::2] for case in cases), key=str
    )
    [deduped_row] = [row for row in actual if row.doc_id == 2]
    assert (deduped_row.removed, deduped_row.n_removed) == (
        [(9, 9 + len(passage))],
        len(passage),
    )
    assert keeps_clutter(actual)


def test_single_sentence_is_deduplicated_only_when_long(spark):
    rng = random.Random(3)
    long_sentence = random_sentences(rng, 1, 60)
    normal_sentence = random_sentences(rng, 1, 25)
    unique_sentences = [random_sentences(rng, 1) for _ in range(4)]
    rows = [
        (
            1,
            f"{unique_sentences[0]} {long_sentence} {unique_sentences[1]} {normal_sentence}",
        ),
        (
            2,
            f"{unique_sentences[2]} {long_sentence} {unique_sentences[3]} {normal_sentence}",
        ),
        (3, long_sentence),
    ]
    actual = collect_sorted_rows(
        dedup_passages(make_corpus_df(spark, rows)), "doc_id", "text"
    )
    assert actual == [
        rows[0],
        (2, f"{unique_sentences[2]} {unique_sentences[3]} {normal_sentence}"),
        (3, ""),
    ]


def test_empty_corpus_returns_no_rows(spark):
    assert collect_sorted_rows(dedup_passages(make_corpus_df(spark, []))) == []
