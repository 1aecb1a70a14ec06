import random
from collections import Counter
from fractions import Fraction

import pytest

from tests.llm.samples import (
    make_corpus_df,
    keeps_clutter,
    split_on_whitespace,
    read_parquet_rows,
    table,
)
from tests.samples import collect_sorted_rows
from wayline.llm import jobs
from wayline.llm.mixing import cyclic_weights, mix_sources

BLOCK, SHARD = 10, 16
WEIGHTS = {"big": 1, "mid": 2, "rare": 5, None: 1.5}


def expected_token_targets(sizes, weights, ratio=Fraction(3, 2), max_epochs=2):
    capped_sources = set()
    while True:
        remaining_budget = ratio * sum(sizes.values()) - sum(
            max_epochs * sizes[source] for source in capped_sources
        )
        remaining_weight = sum(
            Fraction(weights.get(source, 0)) for source in sizes.keys() - capped_sources
        )
        targets = {
            s: (
                max_epochs * sizes[s]
                if s in capped_sources
                else remaining_budget * Fraction(weights.get(s, 0)) / remaining_weight
            )
            for s in sizes
        }
        if not (
            over_cap := {
                source
                for source in sizes
                if targets[source] > max_epochs * sizes[source]
            }
        ):
            return targets
        capped_sources |= over_cap


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = ["big"] * 60 + ["mid"] * 25 + ["rare"] * 3 + [None] * 10 + ["unweighted"]
    base_rows = [
        (i, " ".join(f"{i}:{n}" for n in range(rng.randint(1, 40))), s)
        for i, s in enumerate(sources)
    ]
    long_text = "\n".join(f"long:{n}" for n in range(3000))
    return [
        *base_rows,
        base_rows[0],
        (None, " a\tb c ", "mid"),
        (200, None, "mid"),
        (201, "", "blank"),
        (202, long_text, "big"),
    ]


def build_mix_plan(spark, rows, **options):
    weights_df = table(
        spark,
        "source string, weight double",
        [*WEIGHTS.items(), ("absent", 9), ("big", None)],
    )
    return mix_sources(
        make_corpus_df(spark, rows),
        weights_df,
        ratio=1.5,
        block_tokens=BLOCK,
        shard_blocks=SHARD,
        **options,
    )


@pytest.fixture(scope="module")
def mix(spark, rows):
    return build_mix_plan(spark, rows)


def source_sizes(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_on_whitespace(text))
    return sizes


def test_quotas_match_sainte_lague_apportionment(mix, rows):
    sizes = source_sizes(rows)
    targets = expected_token_targets(sizes, WEIGHTS)
    block_counts = Counter()
    expected = Counter()
    assert dict(collect_sorted_rows(mix.usage(), "source", "target")) == pytest.approx(
        targets
    )
    for block_index in range(
        sum(-(-round(target) // BLOCK) for target in targets.values())
    ):
        eligible_sources = sorted(
            (s for s in sizes if block_counts[s] * BLOCK < round(targets[s])),
            key=lambda s: s or "",
        )
        selected_source = max(
            eligible_sources,
            key=lambda source: targets[source] / (2 * block_counts[source] + 1),
        )
        block_counts[selected_source] += 1
        expected[block_index // SHARD, selected_source] += 1
    assert {
        (shard, source): n for shard, source, n in collect_sorted_rows(mix.quotas())
    } == expected


def test_usage_covers_all_rows_within_epoch_limit(mix, rows):
    usage = mix.usage().collect()
    sampled_tokens = Counter()
    assert Counter((row.doc_id, row.size) for row in usage) == Counter(
        (i, len(split_on_whitespace(t))) for i, t, _ in rows
    )
    for row in usage:
        sampled_tokens[row.source] += row.taken
        assert (
            row.size * (row.target > row.source_size + BLOCK)
            <= row.taken
            <= 2 * row.size
        )
    assert sampled_tokens == pytest.approx(
        {row.source: row.target for row in usage}, abs=0.5
    )
    assert sampled_tokens["unweighted"] == 0


def test_passages_match_token_ranges_and_fill_blocks(spark, mix, rows):
    passages = mix.passages(make_corpus_df(spark, rows)).collect()
    texts = {doc_id: text for doc_id, text, _ in rows}
    assert keeps_clutter(passages)
    tokens_by_block = Counter()
    for row in sorted(passages, key=lambda row: row.slot):
        assert (
            split_on_whitespace(row.text)
            == split_on_whitespace(texts[row.doc_id])[row.first_token :][: row.n_tokens]
        )
        assert row.slot == tokens_by_block[row.shard, row.source, row.block]
        tokens_by_block[row.shard, row.source, row.block] += row.n_tokens
    assert sum(n != BLOCK for n in tokens_by_block.values()) <= len(WEIGHTS)
    assert Counter(key[:2] for key in tokens_by_block) == {
        (shard, source): n for shard, source, n in collect_sorted_rows(mix.quotas())
    }
    assert tokens_by_block.total() == sum(row.taken for row in mix.usage().collect())


def test_sampling_depends_on_seed_but_not_row_order(spark, mix, rows):
    assert collect_sorted_rows(
        build_mix_plan(spark, rows[::-1]).usage()
    ) == collect_sorted_rows(mix.usage())
    assert collect_sorted_rows(
        build_mix_plan(spark, rows, seed=1).usage()
    ) != collect_sorted_rows(mix.usage())


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    docs_df = make_corpus_df(
        spark, [(1, "", source) for source in ("b", None, "😀", "Ａ", "B", "b")]
    )
    assert collect_sorted_rows(cyclic_weights(docs_df, (3, 1, 2))) == [
        ("B", 3),
        ("b", 1),
        ("Ａ", 2),
        ("😀", 3),
        (None, 1),
    ]


def test_standard_mix_meets_token_targets_within_tolerance(spark, town):
    sizes = source_sizes(
        read_parquet_rows(town, "documents", "doc_id", "text", "source")
    )
    expected_targets = expected_token_targets(
        sizes, {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted(sizes))}
    )
    totals = (
        jobs.source_mix(spark, town)
        .groupBy("source", "source_size", "target")
        .sum("taken")
        .collect()
    )
    assert len(totals) == len(sizes)
    for source, size, target, sampled_tokens in totals:
        assert (size, target, sampled_tokens) == (
            sizes[source],
            pytest.approx(expected_targets[source]),
            pytest.approx(target, abs=0.6),
        )


@pytest.mark.parametrize(("n_sources", "size"), [(60, 20), (300, 70)])
def test_sources_smaller_than_one_block_meet_token_targets(spark, n_sources, size):
    docs_df = make_corpus_df(
        spark, [(i, "word " * size, f"s{i}") for i in range(n_sources)]
    )
    usage = collect_sorted_rows(
        jobs.build_standard_mix(docs_df).usage(), "taken", "target"
    )
    assert len(usage) == n_sources and all(
        abs(sampled_tokens - target) <= 0.5 < target for sampled_tokens, target in usage
    )


def test_empty_corpus_returns_empty_mix(spark):
    empty_mix = jobs.build_standard_mix(make_corpus_df(spark, []))
    assert (
        collect_sorted_rows(empty_mix.usage())
        == collect_sorted_rows(empty_mix.quotas())
        == collect_sorted_rows(empty_mix.passages(make_corpus_df(spark, [])))
        == []
    )
