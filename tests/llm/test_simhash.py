import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.samples import (
    ascii_lower,
    make_corpus_df,
    sort_rows,
    keeps_clutter,
    random_sentences,
    split_on_whitespace,
    read_parquet_rows,
    table,
)
from tests.samples import collect_sorted_rows
from wayline.llm import jobs
from wayline.llm.components import connected_components
from wayline.llm.simhash import (
    drop_near_duplicates,
    find_hamming_neighbours,
    find_near_duplicates,
)


def simhash(text):
    words = split_on_whitespace(ascii_lower(text or ""))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bits = np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    return sum(
        1 << bit
        for bit, votes in enumerate(bits.sum(axis=0))
        if 2 * votes > len(hashes)
    )


def brute_force_clusters(rows):
    fingerprints, clusters = [simhash(text) for _, text in rows], []
    for i, fingerprint in enumerate(fingerprints):
        matching_clusters = [
            cluster
            for cluster in clusters
            if any((fingerprint ^ fingerprints[j]).bit_count() <= 3 for j in cluster)
        ]
        clusters = [
            cluster for cluster in clusters if cluster not in matching_clusters
        ] + [{i}.union(*matching_clusters)]
    for cluster in clusters:
        component_id = min(
            (rows[i][0] for i in cluster if rows[i][0] is not None), default=None
        )
        yield from (
            (rows[i][0], f"{fingerprints[i]:016x}", component_id) for i in cluster
        )


@pytest.fixture(scope="module")
def odd_rows():
    rng = random.Random(1)
    text = random_sentences(rng, 150)
    long_text = random_sentences(rng, 10_000)
    duplicate_rows = [
        (5, text),
        (5, text),
        (None, text),
        (7, text.replace(" ", "\t\n").replace("a", "A")),
        (9, text + " more"),
    ]
    short_rows = [
        (20, None),
        (21, ""),
        (22, " \n"),
        (23, "one"),
        (24, "one two"),
        (25, "a b c d"),
        (26, "É"),
        (27, "é"),
    ]
    return [
        *duplicate_rows,
        *short_rows,
        (None, random_sentences(rng, 9)),
        (30, long_text),
        (31, long_text[9:]),
    ]


def test_edge_case_clusters_match_brute_force(spark, odd_rows):
    assert collect_sorted_rows(
        find_near_duplicates(make_corpus_df(spark, odd_rows))
    ) == sort_rows(brute_force_clusters(odd_rows))


def test_simhash_components_job_matches_brute_force(spark, town):
    expected = brute_force_clusters(
        read_parquet_rows(town, "documents", "doc_id", "text")
    )
    assert collect_sorted_rows(jobs.simhash_components(spark, town)) == sort_rows(
        expected
    )


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark, odd_rows):
    deduped_rows = drop_near_duplicates(make_corpus_df(spark, odd_rows)).collect()
    assert sort_rows((row.doc_id,) for row in deduped_rows) == sort_rows(
        {row[2:] for row in brute_force_clusters(odd_rows)}
    )
    assert keeps_clutter(deduped_rows)


def test_drop_near_duplicates_shuffles_text_once(spark, tiny_town, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    drop_near_duplicates(
        session.read.parquet(f"{tiny_town}/documents.parquet")
    ).explain("formatted")
    assert len(re.findall(r"\) Exchange\nInput .*row#", capsys.readouterr().out)) == 1


@pytest.mark.parametrize(("distance", "segments"), [(3, 2), (4, 2), (5, 3), (3, 4)])
def test_finds_all_hamming_neighbours_in_dense_clusters(spark, distance, segments):
    rng = random.Random(2)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for _ in range(300)
    )
    fingerprints = {rng.choice(centres) ^ mask for mask in flip_masks}
    fingerprints_df = table(
        spark,
        "fingerprint long",
        [(value - (value >> 63 << 64),) for value in fingerprints],
    )
    adjacency_rows = find_hamming_neighbours(
        fingerprints_df, distance, segments, tile_size=4
    ).collect()
    actual_pairs = {
        frozenset((node % 2**64, neighbour % 2**64))
        for node, neighbours in adjacency_rows
        for neighbour in neighbours
    }
    assert actual_pairs == {
        frozenset((a, b))
        for a in fingerprints
        for b in fingerprints
        if 0 < (a ^ b).bit_count() <= distance
    }


def test_connected_components_handles_long_paths_and_star_graphs(spark):
    rng = random.Random(3)
    nodes = rng.sample(range(-5000, 5000), 700)
    path, star = nodes[:400], nodes[400:]
    adjacency_rows = (
        [(a, [b]) for a, b in zip(path, path[1:])]
        + [(leaf, [max(star), leaf]) for leaf in star]
        + [(9999, [])]
    )
    rng.shuffle(adjacency_rows)
    components_df = connected_components(
        table(spark, "node long, neighbours array<long>", adjacency_rows)
    )
    assert collect_sorted_rows(components_df) == sorted(
        (node, min(component))
        for component in (path, star)
        for node in component
        if node != min(component)
    )


def test_empty_corpus_returns_no_rows(spark):
    assert collect_sorted_rows(find_near_duplicates(make_corpus_df(spark, []))) == []
