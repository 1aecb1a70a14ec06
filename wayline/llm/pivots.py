"""Find all word pairs at edit distance 1 using the pivotal prefix filter (Deng, Li and Feng, 2014).

Bigrams are ranked by ascending frequency, and a word's three rarest form its prefix. Two non-overlapping prefix bigrams
are its pivots. A single edit changes at most one pivot, and the other appears in the prefix of every matching word
whose own prefix ends at the same or a higher rank. Pivots therefore probe an index of prefixes, and the resulting
candidates are verified.

At edit distance 1, the position filter is exact. An edit after the first pivot leaves the word unchanged from its start
through that pivot, and any other edit leaves it unchanged from the second pivot to its end. Each index bucket is thus
keyed by a bigram, its offset from one end of the word, and the characters in between.

There are few distinct bigrams, so buckets grow with the vocabulary. Oversized buckets are split without losing pairs:
first by word length, then recursively by which half of the remaining characters contains the edit. Spark splits until
buckets fit in a task, and each task continues until every entry is compared with only a few pivots. Every pair is
emitted exactly once.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.llm.words import SpanHasher
from wayline.operators.frames import union_all
from wayline.operators.runs import get_max_chunk_rows
from wayline.session import get_parallelism, get_shuffle_partitions
from wayline.sources.scratch import stage

GRAM, PIVOTS, PREFIX = 2, 2, 3
MIN_WORD_LENGTH = GRAM * PIVOTS

# An edit creates up to two bigrams, so in the other word a pivot is at most fifth among ties, after two rarer bigrams.
_PREFIX_WITH_TIES = 7
# Number of hash buckets used to count bigrams. Any fixed ordering gives exact results.
_GRAM_BUCKETS = 65_521
_FEW_PIVOTS = 8
_SKEW_FACTOR = 4

_ENTRIES_SCHEMA = """word string, n long, last int, origin int, head int, tail int, until int, longer int, bucket long,
    divisible boolean"""
_PAIRS_SCHEMA = "word string, n long, other string, other_n long"


def find_single_edit_pairs(words: DataFrame) -> DataFrame:
    """Return each pair of words that differ by one inserted, deleted or substituted code point, exactly once.

    `words` must be a materialized table of distinct words of at least `MIN_WORD_LENGTH` code points, each with a
    number `n`. The output columns are `word`, `n`, `other` and `other_n`.
    """
    spark = words.sparkSession
    n_entries = words.count() * 2 * PREFIX
    rows_per_slot = get_max_chunk_rows(spark)
    words = words.select("word", "n").repartition(
        max(get_parallelism(spark), n_entries // (16 * rows_per_slot)), "word"
    )
    weights = _count_bigrams(words)
    entries = _mapped(words, lambda letters, _: _build_index(letters, weights))
    balanced_dfs = []
    while True:
        n_slots = max(
            math.ceil(n_entries / rows_per_slot),
            _SKEW_FACTOR * get_shuffle_partitions(spark),
        )
        slotted_entries = entries.selectExpr(
            "*", f"{len(balanced_dfs)} AS splits", f"pmod(bucket, {n_slots}) AS slot"
        )
        slot_counts = (
            slotted_entries.filter("divisible").groupBy("slot", "divisible").count()
        )
        skewed_slots = stage(
            slot_counts.filter(f"count > {_SKEW_FACTOR * rows_per_slot}")
        )
        n_entries = 2 * (skewed_slots.agg(F.sum("count")).first()[0] or 0)
        balanced_dfs.append(
            slotted_entries.join(skewed_slots, ["slot", "divisible"], "anti")
            if n_entries
            else slotted_entries
        )
        if not n_entries:
            return (
                union_all(balanced_dfs)
                .drop("bucket", "divisible")
                .groupBy("splits", "slot")
                .applyInArrow(_probe_slot, _PAIRS_SCHEMA)
            )
        skewed_entries = slotted_entries.join(
            skewed_slots, ["slot", "divisible"], "semi"
        )
        entries = stage(
            _mapped(
                skewed_entries, lambda letters, batch: _Entries.of(batch).split(letters)
            )
        )


def choose_pivots(places: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
    """Return the positions, left to right, of each row's `PIVOTS` non-overlapping bigrams with the lowest total weight.

    Uses dynamic programming: `cost` is the minimum weight of the pivots so far, for each choice of the last pivot.
    """
    rows = np.arange(len(places))
    cost = weights
    backpointers = []
    can_precede = places[:, None, :] + GRAM <= places[:, :, None]
    for _ in range(PIVOTS - 1):
        predecessor_costs = np.where(can_precede, cost[:, None, :], np.inf)
        backpointers.append(predecessor_costs.argmin(axis=2))
        cost = weights + predecessor_costs.min(axis=2)
    selected = [cost.argmin(axis=1)]
    for predecessors in reversed(backpointers):
        selected.append(predecessors[rows, selected[-1]])
    return [places[rows, gram] for gram in reversed(selected)]


class _EncodedWords:
    """A batch of words encoded as one flat array of code points."""

    def __init__(self, words: pa.Array):
        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, len(words)], words), pa.scalar("", words.type)
        )[0].as_py()
        self.codes = np.frombuffer(joined.encode("utf-32-le"), np.int32)
        self.length = pc.utf8_length(words).to_numpy().astype(np.int64)
        self.end = np.cumsum(self.length)
        self.start = self.end - self.length
        self.hash = SpanHasher(self.codes)

    def grams(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word index, position within the word and hash bucket of every bigram."""
        word_idx = np.repeat(np.arange(len(self.length)), self.length - 1)
        offset = np.arange(len(word_idx)) + word_idx
        return (
            word_idx,
            offset - self.start[word_idx],
            (self.codes[offset] * 256 + self.codes[offset + 1]) % _GRAM_BUCKETS,
        )

    def agreement(
        self, left_start: np.ndarray, right_start: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Return the common prefix length at each pair of offsets, capped at `limit`, using a doubling stride."""
        match_length, active, stride = (
            np.zeros_like(limit),
            np.flatnonzero(limit > 0),
            1,
        )
        while len(active):
            offsets = stride - 1 + np.arange(stride)[:, None]
            left_codes, right_codes = (
                self.codes.take(start[active] + offsets, mode="clip")
                for start in (left_start, right_start)
            )
            n_matched = np.logical_and.accumulate(left_codes == right_codes).sum(axis=0)
            match_length[active] += n_matched
            active, stride = (
                active[(n_matched == stride) & (match_length[active] < limit[active])],
                2 * stride,
            )
        return np.minimum(match_length, limit)


class _Entries(NamedTuple):
    """Prefix index entries. `last` is the rank of the most frequent bigram in the prefix of the word at `row`.

    The bucket key consists of the bigram's `origin` (its offset from the start of the word, or from the end if
    negative), the first `head` and last `tail` characters and, after a split, the length of the `longer` word of a
    pair. A pivot emits only the pairs whose first mismatch is in the range [`head`, `until`).
    """

    row: np.ndarray
    last: np.ndarray
    origin: np.ndarray
    head: np.ndarray
    tail: np.ndarray
    until: np.ndarray
    longer: np.ndarray

    @classmethod
    def of(cls, batch: pa.Table | pa.RecordBatch) -> "_Entries":
        return cls(
            np.arange(len(batch)),
            *(batch[name].to_numpy().astype(np.int64) for name in cls._fields[1:]),
        )

    def take(self, selection: np.ndarray) -> "_Entries":
        return _Entries(*(column[selection] for column in self))

    def buckets(self, letters: _EncodedWords) -> np.ndarray:
        start = letters.start[self.row]
        end = letters.end[self.row]
        head_tail_hash = letters.hash(start, start + self.head) + 3 * letters.hash(
            end - self.tail, end
        )
        return head_tail_hash + (self.origin << 32) + self.longer

    def divisible(self) -> np.ndarray:
        """Return whether each entry's bucket can be split further.

        False once the edit position is known. All words in such a bucket are within one edit of each other.
        """
        return (self.longer == 0) | (self.longer - self.head - self.tail > 1)

    def split(self, letters: _EncodedWords) -> "_Entries":
        has_length = self.longer > 0
        midpoint = (self.head + self.longer - self.tail) // 2
        length = letters.length[self.row]
        left = self._replace(
            longer=np.where(has_length, self.longer, length),
            tail=np.where(has_length, self.longer - midpoint, self.tail),
            until=np.where(has_length, np.minimum(self.until, midpoint), self.until),
        )
        right = self._replace(
            longer=np.where(has_length, self.longer, length + 1),
            head=np.where(has_length, midpoint, self.head),
        )
        return _Entries(*map(np.concatenate, zip(left, right)))


def _count_bigrams(words: DataFrame) -> np.ndarray:
    """Count bigram occurrences in the vocabulary by hash bucket."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                list(np.unique_counts(_EncodedWords(batch["word"]).grams()[2])),
                ["gram", "n"],
            )

    counts = (
        words.mapInArrow(count_batches, "gram int, n long")
        .groupBy("gram")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    return np.bincount(counts["gram"].to_numpy(), counts["n"].to_numpy(), _GRAM_BUCKETS)


def _mapped(
    df: DataFrame, build_entries: Callable[[_EncodedWords, pa.RecordBatch], _Entries]
) -> DataFrame:
    """Apply `build_entries` to each Arrow batch and return the entries with their words and bucket keys."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters = _EncodedWords(batch["word"])
            entries = build_entries(letters, batch)
            columns = {name: batch[name].take(entries.row) for name in ("word", "n")}
            columns |= {
                name: getattr(entries, name).astype(np.int32)
                for name in entries._fields[1:]
            }
            yield pa.record_batch(
                columns
                | {"bucket": entries.buckets(letters), "divisible": entries.divisible()}
            )

    return df.mapInArrow(map_batches, _ENTRIES_SCHEMA)


def _build_index(letters: _EncodedWords, weights: np.ndarray) -> _Entries:
    """Index each word's prefix bigrams twice, by offset from the start and from the end, and mark the pivots."""
    word_idx, positions, gram = letters.grams()
    rank = np.argsort(np.argsort(weights, kind="stable"))[gram]
    prefix_idx = np.arange(_PREFIX_WITH_TIES)
    rows = np.arange(len(letters.length))
    rarest = np.lexsort((rank, word_idx)).take(
        (letters.start - rows)[:, None] + prefix_idx, mode="clip"
    )
    first_pivot, second_pivot = choose_pivots(
        positions[rarest[:, :PREFIX]], weights[gram[rarest[:, :PREFIX]]]
    )

    last_rank = rank[rarest[:, PREFIX - 1]]
    prefix = rarest[
        (prefix_idx < letters.length[:, None] - 1)
        & (rank[rarest] <= last_rank[:, None])
    ]
    row = word_idx[prefix]
    pos = positions[prefix]
    zeros = np.zeros(len(prefix), np.int64)
    length = letters.length[row]
    from_start = _Entries(
        row,
        last_rank[row],
        pos,
        pos + GRAM,
        zeros,
        (pos == first_pivot[row]) * (length + 1),
        zeros,
    )
    from_end = _Entries(
        row,
        last_rank[row],
        pos - length,
        zeros,
        length - pos,
        (pos == second_pivot[row]) * (first_pivot[row] + GRAM),
        zeros,
    )
    return _Entries(*map(np.concatenate, zip(from_start, from_end)))


def _probe_slot(slot: pa.Table) -> pa.Table:
    """Compare each pivot in a slot with the entries in its bucket and return the verified pairs."""
    letters = _EncodedWords(slot["word"].combine_chunks())
    entries = _Entries.of(slot)
    pairs = []
    while len(entries.row):
        bucket_keys = entries.buckets(letters)
        order = np.argsort(bucket_keys)
        entries = entries.take(order)
        bucket_keys = bucket_keys[order]
        bucket_idx = np.append(0, np.cumsum(bucket_keys[1:] != bucket_keys[:-1]))
        is_pivot = entries.until > entries.head
        sizes = np.bincount(bucket_idx)
        needs_split = (
            np.bincount(bucket_idx, is_pivot)[bucket_idx] > _FEW_PIVOTS
        ) & entries.divisible()

        probes = np.flatnonzero(is_pivot & ~needs_split & (sizes[bucket_idx] > 1))
        n_candidates = sizes[bucket_idx[probes]]
        candidates = np.arange(n_candidates.sum()) + np.repeat(
            np.cumsum(sizes)[bucket_idx[probes]] - np.cumsum(n_candidates), n_candidates
        )
        pairs.append(
            _verified(letters, entries, np.repeat(probes, n_candidates), candidates)
        )
        entries = entries.take(needs_split).split(letters)
    left_rows, right_rows = map(np.concatenate, zip(*pairs))
    columns = [
        slot[name].take(rows)
        for rows in (left_rows, right_rows)
        for name in ("word", "n")
    ]
    return pa.table(columns, ["word", "n", "other", "other_n"])


def _verified(
    letters: _EncodedWords, entries: _Entries, pivot: np.ndarray, candidate: np.ndarray
) -> tuple:
    """Return the row indices of the candidate pairs at edit distance 1 that their pivot is responsible for emitting."""
    length = letters.length[entries.row]
    max_length, length_diff = (
        np.maximum(length[pivot], length[candidate]),
        length[candidate] - length[pivot],
    )
    eligible = (
        (entries.last[pivot] <= entries.last[candidate])
        & (pivot != candidate)
        & (np.abs(length_diff) <= 1)
    )
    eligible = np.flatnonzero(
        eligible
        & ((entries.longer[pivot] == 0) | (entries.longer[pivot] == max_length))
    )
    pivot, candidate, max_length, length_diff = (
        column[eligible] for column in (pivot, candidate, max_length, length_diff)
    )

    left_rows = entries.row[pivot]
    right_rows = entries.row[candidate]
    head = entries.head[pivot]
    left_start = letters.start[left_rows]
    right_start = letters.start[right_rows]
    edit_pos = head + letters.agreement(
        left_start + head, right_start + head, max_length - np.abs(length_diff) - head
    )
    suffix_length = max_length - edit_pos - 1
    is_match = (suffix_length >= 0) & (edit_pos < entries.until[pivot])
    is_match &= (
        letters.agreement(
            letters.end[left_rows] - suffix_length,
            letters.end[right_rows] - suffix_length,
            suffix_length * is_match,
        )
        == suffix_length
    )
    is_match &= letters.agreement(left_start, right_start, head * is_match) == head
    # Words whose prefixes end at the same rank match in both directions. To avoid duplicates, emit the pair from the
    # shorter word, breaking ties lexicographically.
    sorts_first = letters.codes.take(
        left_start + edit_pos, mode="clip"
    ) < letters.codes.take(right_start + edit_pos, mode="clip")
    is_match &= (entries.last[pivot] < entries.last[candidate]) | np.where(
        length_diff == 0, sorts_first, length_diff > 0
    )
    return left_rows[is_match], right_rows[is_match]
