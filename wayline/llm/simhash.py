"""Near-duplicate detection with SimHash (Charikar, 2002) and multi-index hashing (Norouzi et al., 2012).

If two fingerprints differ in at most d bits, one of their m segments differs in at most d // m bits. Each fingerprint
therefore probes a small Hamming ball around each of its segments and checks the full distance to every candidate.
The search has no false negatives. Exact duplicates share a fingerprint and are searched once.
"""

from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wayline.llm import corpus
from wayline.llm.batches import make_row_udf
from wayline.llm.components import connected_components
from wayline.operators.frames import let
from wayline.sources.scratch import stage

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    segments: int = 2,
    tile_size: int = 256,
) -> DataFrame:
    """Return each row's `doc_id`, hex `fingerprint` and `component_id`, the lowest id in its connected component.

    Text is split on ASCII whitespace and A-Z is lowercased. A fingerprint bit is set if it is set in the XXH64 hash
    of more than half of the shingles, so a tie gives 0. A text with too few words forms a single shingle. Null, empty
    and blank texts have fingerprint 0, which is matched like any other. Texts are never truncated.

    Duplicate rows are preserved. Rows with a null id are assigned a component, but `component_id` is null only if all
    ids in the component are. Extra columns are ignored, and an empty corpus returns no rows. `segments` and
    `tile_size` affect performance only.
    """
    members = _assign_components(docs, shingle_words, max_distance, segments, tile_size)
    component_ids = stage(
        members.groupBy("component").agg(F.min("doc.doc_id").alias("component_id"))
    )
    hex_fingerprint = "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint"
    return members.join(component_ids, "component").selectExpr(
        "doc.doc_id", hex_fingerprint, "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    segments: int = 2,
    tile_size: int = 256,
) -> DataFrame:
    """Keep exactly one unchanged row per `find_near_duplicates` component, choosing the lowest id (nulls last)."""
    members = _assign_components(docs, shingle_words, max_distance, segments, tile_size)
    representatives = members.groupBy("component").agg(
        F.expr("min(struct(doc.doc_id IS NULL, doc)).doc AS doc")
    )
    return corpus.unpack_rows(
        corpus.deduplicate_packed_rows(corpus.pack_rows(docs)).join(
            representatives, "doc", "left_semi"
        )
    )


def find_hamming_neighbours(
    fingerprints: DataFrame, max_distance: int, segments: int, tile_size: int
) -> DataFrame:
    """Link distinct `fingerprint` values, returning rows of a `node` and some of its `neighbours` within `max_distance`.

    Every matching pair appears in at least one direction. Two 32-bit segments keep buckets small for up to tens of
    billions of fingerprints. Skewed buckets are split into tiles of about `tile_size` fingerprints.
    """
    segment_spans = [
        (low, high - low)
        for low, high in pairwise(64 * i // segments for i in range(segments + 1))
    ]
    segments_sql = ", ".join(
        f"shiftrightunsigned(shiftleft(fingerprint, {low}), {64 - width})"
        for low, width in segment_spans
    )
    entries = fingerprints.selectExpr(
        "fingerprint", f"posexplode(array({segments_sql})) AS (segment, value)"
    )
    bucket_keys = ["segment", "value"]

    skewed_buckets = stage(
        entries.groupBy(*bucket_keys).count().filter(f"count > {tile_size}")
    )
    tile = F.expr(
        f"coalesce(pmod(xxhash64(fingerprint), count DIV {tile_size} + 1), 0) AS tile"
    )
    tiled = stage(
        entries.join(skewed_buckets, bucket_keys, "left").select(
            *bucket_keys, tile, "fingerprint"
        )
    )
    index = tiled.groupBy(*bucket_keys, "tile").agg(
        F.collect_list("fingerprint").alias("members")
    )

    # Hamming distance is symmetric, so each segment only needs to probe values up to its own.
    masks = _hamming_ball_masks(
        max(width for _, width in segment_spans), max_distance // segments
    )
    flips = entries.selectExpr(
        "*", f"explode(array({', '.join(f'{mask}L' for mask in masks)})) AS flip"
    )
    probes = flips.filter("value ^ flip <= value").selectExpr(
        "fingerprint AS node", "segment", "value ^ flip AS value"
    )
    neighbours_sql = f"filter(members, member -> bit_count(member ^ node) BETWEEN 1 AND {max_distance})"
    # Force a sort-merge join: the planner underestimates the exploded probes and might broadcast them.
    matches = let(
        probes.hint("merge").join(index, bucket_keys), neighbours=neighbours_sql
    )
    return matches.filter("size(neighbours) > 0").select("node", "neighbours")


def _assign_components(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    segments: int,
    tile_size: int,
) -> DataFrame:
    """Return each row's `doc`, `fingerprint` and `component`, the lowest fingerprint in its connected component."""
    if not 2 <= segments <= 64:
        raise ValueError("A fingerprint has 2 to 64 segments")
    simhash_udf = make_row_udf(lambda text: _simhash(text, shingle_words), pa.int64())
    fingerprints = stage(
        corpus.select_texts(docs).select(
            "doc", simhash_udf("text").alias("fingerprint")
        )
    )
    links = find_hamming_neighbours(
        stage(fingerprints.select("fingerprint").distinct()),
        max_distance,
        segments,
        tile_size,
    )
    labelled = fingerprints.join(
        connected_components(links).toDF("fingerprint", "component"),
        "fingerprint",
        "left",
    )
    return stage(
        labelled.withColumn("component", F.coalesce("component", "fingerprint"))
    )


def _simhash(text: str, shingle_words: int) -> int:
    words = text.encode().lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def _hamming_ball_masks(width: int, radius: int) -> list[int]:
    """Return all `width`-bit masks with at most `radius` bits set."""
    return [
        sum(1 << bit for bit in bits)
        for n_set in range(radius + 1)
        for bits in combinations(range(width), n_set)
    ]
