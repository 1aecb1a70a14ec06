"""Detect verbatim and edited benchmark items in training documents using rare n-gram seeds and local alignment.

A seed is a word trigram, either contiguous or a skip-gram that skips one word before the last. A seed is rare if few
items contain it and its words have low corpus frequencies. The frequency of the seed itself is not a useful signal,
because an item that leaked a million times has frequent seeds.

Each item is aligned with the passage around its seed hits at the word level (Smith and Waterman, 1981), which tolerates
substitutions, insertions and deletions.

Size-capped bitmaps filter out nearly all corpus n-grams before the shuffle. They allow false positives but no false
negatives, and the downstream joins are exact, so results are complete for a benchmark of any size.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.functions import ragged
from wayline.llm import corpus
from wayline.llm.batches import make_batch_udf, struct_list_type, batch_slices
from wayline.llm.words import Words
from wayline.operators.frames import collect_aggregates, collect_sorted
from wayline.operators.skew import lookup_join
from wayline.sources.scratch import stage

_MATCH, _MISMATCH, _GAP = 2, -1, -1

# Word offsets of contiguous and skip-gram seeds.
_TIGHT, _GAPPED = (0, 1, 2), (0, 1, 3)
# How many words an alignment may extend past its outermost seeds, and how far it may deviate from their diagonals.
_REACH, _SLACK = 64, 24
_TEMPLATE_WORDS = 5
_BITS_PER_KEY, _MOST_BITS = 4096, 2**28
# Smoothing prior added to the total word count. Without it, no word could be rare in a small corpus.
_PRIOR_WORDS = 10**6

_ENCODED_WORDS_TYPE = struct_list_type(
    word=pa.int64(), run=pa.int64(), tight=pa.int64(), gapped=pa.int64()
)
_PASSAGES_TYPE = struct_list_type(
    offset=pa.int32(),
    text=pa.string(),
    seeds=pa.list_(pa.int64()),
    places=pa.list_(pa.int64()),
)
_MATCHES_TYPE = struct_list_type(
    item=pa.int64(), score=pa.float64(), start=pa.int32(), end=pa.int32()
)


@dataclass(frozen=True)
class SearchConfig:
    """Thresholds for seed selection and matching.

    A seed needs a total surprisal of at least `min_bits`, but the rarer half of an item's seeds always qualify. Text
    shared by more than `max_shared` items, such as an instruction, is treated as a template and excluded from seeding
    and scoring.

    Scores are normalised by the score of a perfect alignment: 0.5 means half of the item verbatim, or all of it with
    every third word replaced. A match must reach `min_score`. Measured in matched words, that threshold is clamped
    between `min_words`, since shorter matches occur by chance, and `enough_words`. An item with fewer than `min_words`
    non-template words must match in full.
    """

    min_bits: float = 30.0
    max_shared: int = 4
    min_score: float = 0.45
    min_words: int = 6
    enough_words: int = 50

    def __post_init__(self):
        if not 0 < self.min_words <= self.enough_words or self.min_score <= 0:
            raise ValueError(
                "The least score and words must be positive, and the least words at most enough"
            )


def find_leaks(
    docs: DataFrame, items: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return the best match for each of the `items` (`item_id`, `text`) in each document. The output columns are
    `doc_id`, `item_id`, `score`, and the code point offsets `start` (inclusive) and `end` (exclusive).

    Matching ignores case and punctuation. Null and empty texts never match, and long texts are not truncated. An item
    of one or two words is used as its own seed if its surprisal is at least half of `min_bits`; a more common one would
    flag most documents. Null ids are treated as regular ids, and rows with the same id and text are deduplicated. Ties
    go to the earliest match. Extra columns are ignored, and the result is empty if either input is empty.
    """
    return _find_best_matches(docs, items, config).select(
        "doc.doc_id", "item_id", "score", "start", "end"
    )


def score_contamination(
    docs: DataFrame, items: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` (matched by `find_leaks`) and the best match for each row of `docs`.
    Ties go to the lowest `item_id`. If nothing matches, `score` is 0 and the other match columns are null.
    """
    match_summary = (
        _find_best_matches(docs, items, config)
        .groupBy("doc")
        .agg(
            F.count("*").alias("n_items"),
            F.expr("min(struct(-score, item_id, score, start, end)) AS best"),
        )
    )
    joined = corpus.select_texts(docs).select("doc").join(match_summary, "doc", "left")
    return joined.selectExpr(
        "doc.doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "coalesce(best.score, 0) AS score",
        "best.item_id",
        "best.start",
        "best.end",
    )


def decontaminate(
    docs: DataFrame, items: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Drop the rows of `docs` in which `find_leaks` finds a match, leaving the rest unchanged."""
    contaminated_keys = stage(
        _find_best_matches(docs, items, config).select("doc").distinct()
    )
    return corpus.unpack_rows(
        corpus.pack_rows(docs).join(contaminated_keys, "doc", "left_anti")
    )


def smith_waterman(
    item: np.ndarray, score_mask: np.ndarray, passage: np.ndarray, low: int, high: int
) -> tuple[int, int, int]:
    """Return the raw score and the half-open passage word range of the best banded local alignment.

    The band limits the diagonal (passage position minus item position) to the range `low` to `high`. Item words for
    which `score_mask` is false get no match reward and no gap penalty.

    Each DP row has one cell per diagonal. A cell is encoded as score * scale + alignment start, so taking the maximum
    also propagates the start position.
    """
    width = high - low + 1
    scale = len(item) + high - low + 2
    columns = np.arange(low, high + len(item))
    padded = np.where(
        (columns >= 0) & (columns < len(passage)),
        passage.take(columns, mode="clip"),
        -1,
    )
    band_offsets = np.arange(width)
    row = band_offsets
    gap_penalties = band_offsets * _GAP * scale
    best = (0, 0, 0)
    for pos, (word, is_scored) in enumerate(zip(item.tolist(), score_mask.tolist())):
        next_row = row + np.where(
            padded[pos : pos + width] == word,
            _MATCH * is_scored * scale,
            _MISMATCH * scale,
        )
        np.maximum(next_row[:-1], row[1:] + _GAP * is_scored * scale, out=next_row[:-1])
        row = (
            np.maximum.accumulate(
                np.maximum(next_row, band_offsets + pos + 1) - gap_penalties
            )
            + gap_penalties
        )
        best_idx = int((row // scale).argmax())
        raw_score, start = divmod(int(row[best_idx]), scale)
        if raw_score > best[0]:
            best = raw_score, start + low, pos + 1 + best_idx + low
    return best


def _find_best_matches(
    docs: DataFrame, items: DataFrame, config: SearchConfig
) -> DataFrame:
    encoded = items.select(
        "item_id",
        make_batch_udf(_encode_items, _ENCODED_WORDS_TYPE)(
            corpus.sanitize_text("text")
        ).alias("words"),
    )
    texts = corpus.select_texts(docs)
    encoded = stage(encoded.withColumn("item", F.xxhash64("words.word")))
    words = stage(
        _compute_word_weights(encoded.dropDuplicates(["item"]), texts, config)
    )
    seeds = stage(_select_rare_seeds(words, config))
    seed_lengths = collect_aggregates(seeds, lengths="collect_set(n_words)")["lengths"]
    passages = stage(
        _find_candidate_passages(
            texts,
            _broadcast_bitmap(seeds, "seed"),
            [_GAPPED, *(_TIGHT[:n] for n in seed_lengths)],
        )
    )

    passage_keys = ["doc", "offset"]
    hits = lookup_join(
        passages.selectExpr(
            *passage_keys, "inline(arrays_zip(seeds, places)) AS (seed, at)"
        ),
        seeds,
        ["seed"],
    )
    pairs = hits.groupBy(*passage_keys, "item").agg(
        F.expr("sort_array(collect_set(at - place)) AS diagonals"),
        F.expr(f"greatest(min(place) - {_REACH}, 0) AS first"),
        F.expr(f"max(place) + {_REACH} AS until"),
    )
    slices_sql = ", ".join(
        f"slice({name}, first + 1, until - first) AS {name}"
        for name in ("words", "own")
    )
    candidates_agg = F.expr(
        f"collect_list(struct(item, n_own, needed, diagonals, first, {slices_sql})) AS suspects"
    )
    candidates = (
        lookup_join(pairs, _build_item_profiles(words, config), ["item"])
        .groupBy(*passage_keys)
        .agg(candidates_agg)
    )
    align_udf = make_batch_udf(_aligned, _MATCHES_TYPE)
    matches = passages.join(candidates.hint("merge"), passage_keys).select(
        *passage_keys, F.inline(align_udf("text", "suspects"))
    )
    grouped = lookup_join(
        stage(matches), encoded.select("item", "item_id").distinct(), ["item"]
    ).groupBy("doc", "item_id")
    best_matches = grouped.agg(
        F.expr(
            "min(struct(-score, offset + start AS start, offset + end AS end, score)) AS best"
        )
    )
    return best_matches.select("doc", "item_id", "best.score", "best.start", "best.end")


def _hash_seeds(words: Words, shape: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of every seed with the given shape. The hash ignores gaps, so a skip-gram on one
    side matches a contiguous seed on the other where a word was inserted or deleted."""
    starts = np.flatnonzero(
        np.arange(len(words.hashes)) + shape[-1] < words.bounds[1:][words.owner]
    )
    return starts, sum(
        words.hashes[starts + offset] * (2 * i + 1) for i, offset in enumerate(shape)
    )


def _encode_items(texts: list[str]) -> pa.Array:
    """Hash each word of each item, along with the template n-gram and the seeds starting at that word (0 if absent)."""
    words = Words(texts)
    ngram_hashes, contiguous_hashes, gapped_hashes = (
        np.zeros_like(words.hashes) for _ in range(3)
    )
    np.put(ngram_hashes, *words.grams(_TEMPLATE_WORDS))
    np.put(gapped_hashes, *_hash_seeds(words, _GAPPED))
    for n_words in range(1, len(_TIGHT) + 1):
        starts, seeds = _hash_seeds(words, _TIGHT[:n_words])
        length_mask = (
            np.minimum(np.diff(words.bounds), len(_TIGHT))[words.owner[starts]]
            == n_words
        )
        contiguous_hashes[starts[length_mask]] = seeds[length_mask]
    return ragged.pack_structs(
        words.bounds,
        word=words.hashes,
        run=ngram_hashes,
        tight=contiguous_hashes,
        gapped=gapped_hashes,
    )


def _compute_word_weights(
    items: DataFrame, texts: DataFrame, config: SearchConfig
) -> DataFrame:
    """Return one row per item word with its position (`place`), surprisal (`bits`) and non-template flag (`own`)."""
    words = stage(
        items.selectExpr("item", "posexplode(words) AS (place, coded)").select(
            "item", "place", "coded.*"
        )
    )
    word_counts = stage(_count_words(texts, _broadcast_bitmap(words, "word")))
    total_words = word_counts.agg(F.sum("n")).first()[0] or 0
    ngram_counts = (
        words.filter("run != 0")
        .groupBy("run")
        .agg(F.expr("count(DISTINCT item) AS sharing"))
    )
    with_counts = stage(lookup_join(words, word_counts, ["word"], "left"))
    ngram_window = (
        f"PARTITION BY item ORDER BY place ROWS {_TEMPLATE_WORDS - 1} PRECEDING"
    )
    return lookup_join(
        with_counts,
        ngram_counts.filter(f"sharing > {config.max_shared}"),
        ["run"],
        "left",
    ).selectExpr(
        "* EXCEPT (run, n, sharing)",
        f"log2({total_words + _PRIOR_WORDS} / (coalesce(n, 0) + 1)) AS bits",
        f"count(sharing) OVER ({ngram_window}) = 0 AS own",
    )


def _select_rare_seeds(words: DataFrame, config: SearchConfig) -> DataFrame:
    """Select the rare seeds of each `item`, with rows for the first and last position (`place`) of each `seed`.

    If all of an item's seeds are shared with many other items, fall back to the least shared ones.
    """
    lookahead_window = f"PARTITION BY item ORDER BY place ROWS BETWEEN CURRENT ROW AND {_GAPPED[-1]} FOLLOWING"
    contiguous_bits, gapped_bits = (
        " + ".join(f"coalesce(get(ahead, {offset}), 0)" for offset in shape)
        for shape in (_TIGHT, _GAPPED)
    )
    all_seeds = words.selectExpr(
        "*", f"collect_list(bits) OVER ({lookahead_window}) AS ahead"
    ).selectExpr(
        "item",
        "place",
        f"least(size(ahead), {len(_TIGHT)}) AS n_words",
        f"stack(2, tight, {contiguous_bits}, gapped, {gapped_bits}) AS (seed, bits)",
    )
    valid_seeds = all_seeds.filter(
        f"seed != 0 AND (n_words = {len(_TIGHT)} OR bits >= {config.min_bits / 2})"
    )
    positions_agg = F.expr("array_distinct(array(min(place), max(place))) AS places")
    seeds = stage(
        valid_seeds.groupBy("item", "seed", "bits", "n_words").agg(positions_agg)
    )
    with_counts = lookup_join(
        seeds,
        seeds.groupBy("seed").count().filter(f"count > {config.max_shared}"),
        ["seed"],
        "left",
    )
    least_shared = with_counts.selectExpr(
        "*", "rank() OVER (PARTITION BY item ORDER BY count) AS rank"
    ).filter("rank = 1")
    with_median = least_shared.selectExpr(
        "*", "median(bits) OVER (PARTITION BY item) AS usual"
    )
    rare_seeds = with_median.filter(
        F.col("bits") >= F.least("usual", F.lit(config.min_bits))
    )
    return rare_seeds.selectExpr("item", "seed", "n_words", "explode(places) AS place")


def _build_item_profiles(words: DataFrame, config: SearchConfig) -> DataFrame:
    """Return each item's `words`, score mask (`own`), scored word count (`n_own`) and threshold in words (`needed`)."""
    array_aggs = (
        collect_sorted(name, "place").alias(alias)
        for name, alias in (("word", "words"), ("own", "own"))
    )
    items = words.groupBy("item").agg(*array_aggs, F.expr("count_if(own) AS n_own"))
    requires_full_match = f"n_own < {config.min_words}"
    threshold_sql = f"least(greatest({config.min_score}D * n_own, {config.min_words}), {config.enough_words})"
    return items.selectExpr(
        "item",
        "words",
        f"if({requires_full_match}, array_repeat(true, size(own)), own) AS own",
        f"if({requires_full_match}, size(own), n_own) AS n_own",
        f"if({requires_full_match}, size(own), {threshold_sql}) AS needed",
    )


def _count_words(texts: DataFrame, word_bitmap: Broadcast) -> DataFrame:
    """Count the corpus occurrences (`n`) of each `word` in the bitmap. All other words are counted under word 0."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in batch_slices(batch["text"]):
                hashes = Words(batch["text"][row_slice].to_pylist()).hashes
                yield pa.record_batch(
                    list(
                        np.unique_counts(hashes * _bitmap_contains(word_bitmap, hashes))
                    ),
                    ["word", "n"],
                )

    return (
        texts.select("text")
        .mapInArrow(count_partition, "word long, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )


def _find_candidate_passages(
    texts: DataFrame, seed_bitmap: Broadcast, shapes: Sequence[Sequence[int]]
) -> DataFrame:
    """Extract non-overlapping passages around seed bitmap hits. Each row has the passage's `offset` and `text`, its
    candidate `seeds`, and their word positions (`places`)."""

    def extract_passages(doc_texts: list[str]) -> list[list[tuple]]:
        words = Words(doc_texts)
        passages = [[] for _ in doc_texts]
        positions, seeds = map(
            np.concatenate, zip(*(_hash_seeds(words, shape) for shape in shapes))
        )
        hits = np.flatnonzero(_bitmap_contains(seed_bitmap, seeds))
        hits = hits[np.argsort(positions[hits], kind="stable")]
        positions, seeds, doc_indices = (
            positions[hits],
            seeds[hits],
            words.owner[positions[hits]],
        )
        group_starts = np.flatnonzero(
            (np.diff(doc_indices, prepend=-1) > 0)
            | (np.diff(positions, prepend=0) > 2 * _REACH)
        )
        for low, high in zip(group_starts, [*group_starts[1:], len(hits)]):
            doc_idx = doc_indices[low]
            first_word = max(positions[low] - _REACH, words.bounds[doc_idx])
            start = words.start[first_word]
            end = words.end[
                min(positions[high - 1] + _REACH, words.bounds[doc_idx + 1] - 1)
            ]
            passages[doc_idx].append(
                (
                    start,
                    doc_texts[doc_idx][start:end],
                    seeds[low:high],
                    positions[low:high] - first_word,
                )
            )
        return passages

    return texts.select(
        "doc", F.inline(make_batch_udf(extract_passages, _PASSAGES_TYPE)("text"))
    ).distinct()


def _aligned(passages: list[str], suspects: list[list[dict]]) -> list[list[tuple]]:
    """Align each passage with its candidate items, returning at most one match per diagonal band.

    Bands that contain too few of the item's words are skipped.
    """
    words = Words(passages)
    results = [[] for _ in passages]
    for matches, candidates, begin, end in zip(
        results, suspects, words.bounds, words.bounds[1:]
    ):
        passage = words.hashes[begin:end]
        for candidate in candidates:
            item = np.array(candidate["words"])
            score_mask = np.array(candidate["own"])
            diagonals = np.array(candidate["diagonals"]) + candidate["first"]
            for band in np.split(
                diagonals, np.flatnonzero(np.diff(diagonals) > 2 * _REACH) + 1
            ):
                low = int(band[0]) - _SLACK
                high = int(band[-1]) + _SLACK
                band_words = set(passage[max(low, 0) : high + len(item)].tolist())
                if (
                    sum(map(band_words.__contains__, item[score_mask].tolist()))
                    >= candidate["needed"]
                ):
                    raw_score, start, stop = smith_waterman(
                        item, score_mask, passage, low, high
                    )
                    if raw_score >= _MATCH * candidate["needed"]:
                        span = words.start[begin + start], words.end[begin + stop - 1]
                        matches.append(
                            (
                                candidate["item"],
                                raw_score / (_MATCH * candidate["n_own"]),
                                *span,
                            )
                        )
    return results


def _broadcast_bitmap(df: DataFrame, key: str) -> Broadcast:
    """Build and broadcast a membership bitmap of the hashes in column `key`, capped at 32 MiB."""
    n_blocks = (
        min(1 << (_BITS_PER_KEY * (df.count() + 1)).bit_length(), _MOST_BITS) // 64
    )
    by_block = df.groupBy(F.expr(f"shiftright({key}, 6) & {n_blocks - 1} AS at"))
    nonzero_blocks = by_block.agg(
        F.expr(f"bit_or(shiftleft(1L, int({key} & 63))) AS bits")
    ).toArrow()
    bitmap = np.zeros(n_blocks, np.int64)
    bitmap[nonzero_blocks["at"].to_numpy()] = nonzero_blocks["bits"].to_numpy()
    return df.sparkSession.sparkContext.broadcast(bitmap)


def _bitmap_contains(bitmap: Broadcast, hashes: np.ndarray) -> np.ndarray:
    return (
        bitmap.value[(hashes >> 6) & (len(bitmap.value) - 1)] >> (hashes & 63) & 1
    ).astype(bool)
