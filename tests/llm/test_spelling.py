import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import make_corpus_df, table
from tests.samples import collect_sorted_rows
from wayline.llm import pivots
from wayline.llm.spelling import (
    respell,
    find_spelling_variants,
    extract_word_occurrences,
)


def one_edit_apart(left, right):
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def all_near_pairs(words):
    return [
        pair
        for pair in itertools.combinations(sorted(words), 2)
        if one_edit_apart(*pair)
    ]


def expected_groups(counts, ratio=10):
    neighbours = {word: [] for word in counts}
    for left, right in all_near_pairs(counts):
        neighbours[left].append(right)
        neighbours[right].append(left)
    top_neighbour = {
        word: min(candidates, key=lambda candidate: (-counts[candidate], candidate))
        for word, candidates in neighbours.items()
        if candidates
    }
    corrections = {
        word: candidate
        for word, candidate in top_neighbour.items()
        if counts[candidate] >= ratio * counts[word]
    }

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return sorted(
        (
            w,
            corrections.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(corrections.get(w)),
        )
        for w, n in counts.items()
    )


def probe_near_pairs(words, seed=0):
    """Return the pairs found by probing the whole index in a single task, using random bigram weights."""
    weights = (
        np.random.default_rng(seed).integers(1, 4, pivots._GRAM_BUCKETS).astype(float)
    )
    entries = pivots._build_index(pivots._EncodedWords(pa.array(words)), weights)
    matches = pivots._probe_slot(
        pa.table(
            {
                "word": pa.array(words).take(entries.row),
                "n": entries.row,
                **entries._asdict(),
            }
        )
    )
    return sorted(
        tuple(sorted(pair))
        for pair in zip(matches["word"].to_pylist(), matches["other"].to_pylist())
    )


@given(
    st.lists(st.integers(0, 9), min_size=3, max_size=3, unique=True),
    st.tuples(*[st.integers(0, 5)] * 3),
)
def test_pivots_are_minimum_weight_disjoint_bigrams(positions, weights):
    weight_by_position = dict(zip(positions, weights))
    first, second = (
        int(pivot[0])
        for pivot in pivots.choose_pivots(
            np.array([positions]), np.array([weights], float)
        )
    )
    assert first + 2 <= second
    assert weight_by_position[first] + weight_by_position[second] == min(
        weight_by_position[a] + weight_by_position[b]
        for a in positions
        for b in positions
        if a + 2 <= b
    )


@settings(deadline=None, max_examples=60)
@given(st.text("aab😀", min_size=5, max_size=24), st.integers(0, 99))
def test_finds_each_near_pair_exactly_once_with_repeated_bigrams(word, seed):
    edits = itertools.product(range(len(word) + 1), (0, 1), ("", "a", "b", "😀"))
    words = sorted(
        {
            word[:position] + letter + word[position + n_deleted :]
            for position, n_deleted, letter in edits
        }
    )
    assert probe_near_pairs(words, seed) == all_near_pairs(words)


def test_candidate_count_scales_subquadratically(monkeypatch):
    candidate_counts = []
    original_verify = pivots._verified
    monkeypatch.setattr(
        pivots,
        "_verified",
        lambda *args: candidate_counts.append(len(args[-1])) or original_verify(*args),
    )
    rng, candidates_per_word = random.Random(1), []
    for n_words in (4000, 40_000):
        words = sorted(
            {"qxzj" + "".join(rng.choices("abcdefgh", k=12)) for _ in range(n_words)}
        )
        probe_near_pairs(words)
        candidates_per_word.append(sum(candidate_counts) / n_words)
        candidate_counts.clear()
    assert candidates_per_word[1] < 3 * candidates_per_word[0]


def test_variant_groups_match_brute_force(spark, any_group_size):
    rng = random.Random(2)
    words = {"".join(rng.choices("abé", k=rng.randint(4, 7))) for _ in range(500)}
    words |= {"zqxj" + "".join(rng.choices("ab", k=9)) for _ in range(300)}
    counts = {word: rng.choice([2, 2, 3, 5, 9, 18, 40]) for word in sorted(words)}
    rows = [(word,) for word in Counter(counts).elements()] + [
        (None,),
        ("abc",),
        ("abc",),
        ("once",),
    ]
    variants_df = find_spelling_variants(
        table(spark, "word string", rows), min_length=4, ratio=1.5
    )
    assert collect_sorted_rows(variants_df) == expected_groups(counts, 1.5)


def test_find_spelling_variants_handles_edge_case_rows(spark):
    long_word = "ab" * 100_000
    texts = [
        None,
        "",
        "Spelling, " * 200,
        "speling2" * 20,
        "SPELINK spelinK",
        "École×1 Écolier écolier Écolier",
    ]
    texts += [f"{long_word} {long_word}c", "banding bending " * 20, "binding binding"]
    docs_df = make_corpus_df(spark, [*enumerate(texts), (None, texts[6])]).selectExpr(
        "*", "1 AS word", "2 AS n"
    )
    assert collect_sorted_rows(
        find_spelling_variants(extract_word_occurrences(docs_df))
    ) == [
        (long_word, None, long_word, 2, 1, None),
        (f"{long_word}c", None, f"{long_word}c", 2, 1, None),
        ("banding", None, "banding", 20, 2, None),
        ("bending", None, "bending", 20, 2, None),
        ("binding", "banding", "banding", 2, 2, 20),
        ("speling", "spelling", "spelling", 20, 2, 200),
        ("spelink", "speling", "spelling", 2, 1, 20),
        ("spelling", None, "spelling", 200, 1, None),
        ("Écolier", None, "Écolier", 2, 0, None),
    ]


def test_respell_preserves_case_and_surrounding_text(spark):
    replacements = [
        ("speling", "spelling"),
        ("speling", "spewing"),
        ("Écolir", "Écolier"),
        ("regular", "regular"),
    ]
    variants_df = table(
        spark,
        "word string, root string",
        [*replacements, (None, "nothing"), ("nothing", None)],
    )
    expected_by_text = {
        None: (None, 0),
        "": ("", 0),
        "😀 speling, Speling2SPELING misspeling": (
            "😀 spelling, Spelling2SPELLING misspeling",
            3,
        ),
        "Écolir ÉCOLIR écolir": ("Écolier ÉCOLIER écolir", 2),
        "regular nothing": ("regular nothing", 0),
        "speling " * 50_000: ("spelling " * 50_000, 50_000),
    }
    rows = [*enumerate(expected_by_text), *[(None, "Écolir ÉCOLIR écolir")] * 2]
    docs_df = make_corpus_df(spark, rows).selectExpr(
        "*", "1 AS swaps", "2 AS n_respelled"
    )
    actual = collect_sorted_rows(
        respell(docs_df, variants_df, min_length=6),
        "doc_id",
        "text",
        "n_respelled",
        "swaps",
    )
    assert actual == [(doc_id, *expected_by_text[text], 1) for doc_id, text in rows]
    assert collect_sorted_rows(respell(make_corpus_df(spark, []), variants_df)) == []


def test_empty_corpus_returns_no_rows_and_invalid_min_length_raises(spark):
    assert (
        collect_sorted_rows(
            find_spelling_variants(extract_word_occurrences(make_corpus_df(spark, [])))
        )
        == []
    )
    with pytest.raises(ValueError):
        find_spelling_variants(table(spark, "word string", []), min_length=3)
