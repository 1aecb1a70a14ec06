"""Document fingerprints from content-defined chunks, with the normalised chunking of FastCDC (Xia et al., 2016).

A rolling gear hash of the last few bytes determines chunk boundaries, so an edit only shifts nearby boundaries. A
text's fingerprint is the sorted set of its chunks, each packed into one integer: a digest in the high 52 bits and the
byte length in the low 12 bits.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from wayline.llm import corpus
from wayline.llm.batches import make_row_udf
from wayline.sources.scratch import stage

# An n-bit gear hash depends on the last n bytes.
_WINDOW = 16
_GEAR = np.array(
    [xxh3_64_intdigest(bytes([byte])) % 2**_WINDOW for byte in range(256)], np.uint16
)
_LENGTH_MASK = 2**12 - 1


@dataclass(frozen=True)
class Chunker:
    """Splits data into content-defined chunks of `smallest` to `largest` bytes.

    The base boundary probability of 1 / `normal` is divided by `squeeze` until a chunk reaches `normal` bytes, and
    multiplied by `squeeze` after that. This keeps chunk sizes close to `normal`.
    """

    smallest: int = 16
    normal: int = 64
    largest: int = 256
    squeeze: int = 2

    def __post_init__(self):
        if not _WINDOW <= self.smallest <= self.normal <= self.largest <= _LENGTH_MASK:
            raise ValueError(
                f"Chunk sizes must rise from {_WINDOW} bytes at least to {_LENGTH_MASK} at most"
            )

    def chunks(self, data: bytes) -> Iterator[bytes]:
        gear_hashes = _GEAR.take(np.frombuffer(data, np.uint8))
        for shift in (1, 2, 4, 8):
            gear_hashes[shift:] += gear_hashes[:-shift] << shift
        strict_boundaries = (
            gear_hashes < 2**_WINDOW // (self.normal * self.squeeze)
        ).tobytes()
        loose_boundaries = (
            gear_hashes < 2**_WINDOW * self.squeeze // self.normal
        ).tobytes()
        start = 0
        while start < len(data):
            end = (
                strict_boundaries.find(
                    1, start + self.smallest - 1, start + self.normal - 1
                )
                + 1
                or loose_boundaries.find(
                    1, start + self.normal - 1, start + self.largest
                )
                + 1
                or start + self.largest
            )
            yield data[start:end]
            start = end


def fingerprint(text: Column | str, chunker: Chunker = Chunker()) -> Column:
    """Compute the fingerprint of a text without truncating it. Null and empty texts yield an empty set."""

    def hash_chunks(value: str) -> np.ndarray:
        hashes = {
            xxh3_64_intdigest(chunk) & ~_LENGTH_MASK | len(chunk)
            for chunk in chunker.chunks(value.encode())
        }
        return np.sort(np.fromiter(hashes, np.uint64, len(hashes)).view(np.int64))

    return make_row_udf(hash_chunks, pa.list_(pa.int64()))(
        F.make_valid_utf8(F.coalesce(text, F.lit("")))
    )


def weight(chunks: Column | str) -> Column:
    """Return the total size of a set of chunks in bytes."""
    return F.aggregate(
        chunks,
        F.lit(0).cast("long"),
        lambda total, chunk: total + chunk.bitwiseAND(_LENGTH_MASK),
    )


def containment(query: Column | str, reference: Column | str) -> Column:
    """Return the fraction of bytes in the `query` fingerprint whose chunks also occur in `reference`.

    If `query` is empty, return 1 when `reference` is also empty and 0 otherwise.
    """
    overlap_ratio = F.try_divide(
        weight(F.array_intersect(query, reference)), weight(query)
    )
    return F.coalesce(overlap_ratio, (F.size(reference) == 0).cast("double"))


def digest(chunks: Column | str) -> Column:
    """Return the SHA-256 hex digest of a fingerprint, for equality checks."""
    return F.sha2(F.to_json(chunks), 256)


def corpus_containment(
    docs: DataFrame, reference_docs: DataFrame, chunker: Chunker = Chunker()
) -> DataFrame:
    """Compute each document's containment in a reference corpus, returning `doc_id`, `n_bytes` and `containment`.

    Rows with the same id and text are deduplicated, null ids are treated as regular ids, and extra columns are ignored.
    Containment is 0 for null and empty texts, and for all texts if the reference corpus is empty. Reference chunks are
    deduplicated first, so a chunk shared by many documents does not cause join fan-out.
    """
    reference_chunks = reference_docs.select(
        F.explode(fingerprint("text", chunker)).alias("chunk")
    ).distinct()
    fingerprints = (
        corpus.select_texts(docs)
        .select("doc", fingerprint("text", chunker).alias("chunks"))
        .dropDuplicates(["doc"])
    )
    chunks = fingerprints.selectExpr("doc", "explode_outer(chunks) AS chunk")
    flagged_chunks = chunks.join(
        stage(reference_chunks.withColumn("known", F.lit(True))), "chunk", "left"
    )
    totals = flagged_chunks.groupBy("doc").agg(
        F.expr(f"coalesce(sum(chunk & {_LENGTH_MASK}), 0) AS n_bytes"),
        F.expr(f"sum(chunk & {_LENGTH_MASK}) FILTER (WHERE known) AS n_known"),
    )
    return totals.selectExpr(
        "doc.doc_id", "n_bytes", "coalesce(n_known / n_bytes, 0D) AS containment"
    )
