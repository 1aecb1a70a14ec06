import random
import statistics

import pytest

from tests.llm.samples import make_corpus_df, random_sentences, table
from tests.samples import collect_sorted_rows
from wayline.llm import fingerprints
from wayline.llm.fingerprints import (
    Chunker,
    containment,
    corpus_containment,
    digest,
    fingerprint,
)


def reference_chunks(data, chunker):
    chunk, gear_hash = bytearray(), 0
    for byte in data:
        chunk.append(byte)
        gear_hash = (2 * gear_hash + int(fingerprints._GEAR[byte])) % 2**16
        cut_probability = (
            1 / (chunker.normal * chunker.squeeze)
            if len(chunk) < chunker.normal
            else chunker.squeeze / chunker.normal
        )
        if len(chunk) == chunker.largest or (
            len(chunk) >= chunker.smallest and gear_hash < cut_probability * 2**16
        ):
            yield bytes(chunk)
            chunk, gear_hash = bytearray(), 0
    if chunk:
        yield bytes(chunk)


def containment_ratio(query, reference):
    query_chunks, ref_chunks = (
        set(Chunker().chunks((text or "").encode())) for text in (query, reference)
    )
    return (
        sum(map(len, query_chunks & ref_chunks)) / sum(map(len, query_chunks))
        if query_chunks
        else float(not ref_chunks)
    )


@pytest.mark.parametrize(
    "sizes", [Chunker(), Chunker(32, 128, 160, 4), Chunker(16, 16, 16)]
)
@pytest.mark.parametrize(
    "text", ["", "x", "x" * 999, random_sentences(random.Random(1), 300)], ids=len
)
def test_chunks_match_reference_rolling_hash(text, sizes):
    assert list(sizes.chunks(text.encode())) == list(
        reference_chunks(text.encode(), sizes)
    )


def test_normalized_chunking_reduces_size_variance():
    data = random_sentences(random.Random(2), 3000).encode()
    baseline_stdev, normalized_stdev = (
        statistics.stdev(map(len, Chunker(squeeze=factor).chunks(data)))
        for factor in (1, 4)
    )
    assert normalized_stdev < baseline_stdev / 2


def test_rejects_min_chunk_size_below_hash_window():
    with pytest.raises(ValueError):
        Chunker(smallest=8)


def test_containment_is_shift_resistant_and_length_weighted(spark):
    rng = random.Random(3)
    text = random_sentences(rng, 200)
    other_text = random_sentences(rng, 200)
    long_text = random_sentences(rng, 30_000)
    pairs = [
        (text, "é" + text),
        (text, text[:5000] + other_text),
        (text, other_text),
        (text[3000:], text),
        (long_text, long_text + text),
    ]
    pairs += [(None, ""), ("", "x"), ("x", None), (text, text)]
    pairs_df = table(
        spark, "n int, a string, b string", [(n, *pair) for n, pair in enumerate(pairs)]
    )
    fingerprints_df = pairs_df.select(
        "n", fingerprint("a").alias("a"), fingerprint("b").alias("b")
    )
    digests_match = (digest("a") == digest("b")).alias("same")
    actual = collect_sorted_rows(
        fingerprints_df.select("n", containment("a", "b").alias("share"), digests_match)
    )
    assert [ratio for _, ratio, _ in actual] == pytest.approx(
        [containment_ratio(*pair) for pair in pairs]
    )
    assert [round(ratio, 1) for _, ratio, _ in actual] == [1, 0.5, 0, 1, 1, 1, 0, 0, 1]
    assert [n for n, _, digests_match in actual if digests_match] == [5, 8]


def test_corpus_containment_uses_all_reference_documents(spark):
    first, second, unseen = (
        random_sentences(random.Random(seed), 200) for seed in range(3)
    )
    reference_df = make_corpus_df(
        spark, [(1, first), (1, first), (None, second), (3, None)]
    )
    docs_df = make_corpus_df(
        spark,
        [
            (1, second + first),
            (1, second + first),
            (2, unseen + first),
            (3, None),
            (None, unseen),
        ],
    )
    ratios = collect_sorted_rows(
        corpus_containment(docs_df, reference_df), "doc_id", "round(containment, 1)"
    )
    assert ratios == [(1, 1), (2, 0.5), (3, 0), (None, 0)]
    assert (
        collect_sorted_rows(
            corpus_containment(docs_df, make_corpus_df(spark, [])), "containment"
        )
        == [(0,)] * 4
    )
    assert (
        collect_sorted_rows(corpus_containment(make_corpus_df(spark, []), reference_df))
        == []
    )
