"""Split large text files into records in parallel when record boundaries depend on quotes and brackets.

The parser state at any byte depends on all preceding bytes, but consists of only two values: the quote state and the
nesting depth. Each task reads a byte range and records every chunk's state transition for both an unquoted and a quoted
start. Running totals over these transitions give each chunk's actual start state, and the chunks are then split in
parallel. Only records that span chunks are shuffled for reassembly.

The byte ranges come from Spark's text reader, so any file system and compression codec that Spark reads is supported.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.operators.frames import PRECEDING_ROWS_FRAME
from wayline.sources.files import ZSTD_OPTIONS
from wayline.sources.scratch import stage

CHUNK_BYTES = 2**18

# Small row groups limit batch size: Parquet readers load thousands of rows at once, but never more than one row group.
_ROW_GROUP_OPTIONS = {"parquet.block.size": str(2**22)}
_CHUNK_KEY = ["file", "split", "chunk"]
_CHUNK_WINDOW_SQL = "PARTITION BY file ORDER BY split, chunk"


@dataclass(frozen=True)
class SplitSyntax:
    """Rules for finding record boundaries in a text format.

    A chunk may start at any `separator`, a frequent character that is never the second in an escape sequence. `scan`
    takes a chunk's bytes and whether it starts inside quotes. It returns whether the chunk ends inside quotes, the
    offsets of the unquoted structural characters, and the change in nesting depth at each. A structural character is
    a boundary if the depth on both sides of it is at most `deepest`.
    """

    separator: str
    scan: Callable[[np.ndarray, bool], tuple[bool, np.ndarray, np.ndarray]]
    deepest: int = 0


def read_pieces(spark: SparkSession, path: str, syntax: SplitSyntax) -> DataFrame:
    """Read the files at a path and split them into pieces before each boundary.

    Each row has a numeric `file` ID, a 0-based `piece_no` within the file, the `text`, and the `depth` just after the
    piece's leading boundary. Piece 0 is the text before the first boundary.
    """
    lines_df = spark.read.text(path, lineSep=syntax.separator).selectExpr(
        "xxhash64(_metadata.file_path) AS file",
        "_metadata.file_block_start AS split",
        "binary(value) AS data",
    )
    schema = "file long, split long, chunk long, data binary, ends_quoted array<boolean>, descent array<long>"
    # Materialize the chunks because Spark may choose different input splits on a second read.
    chunks_df = stage(
        lines_df.mapInArrow(_make_chunker(syntax, CHUNK_BYTES), schema),
        **_ROW_GROUP_OPTIONS,
        **ZSTD_OPTIONS,
    )
    state_df = chunks_df.select(*_CHUNK_KEY, "data").join(
        stage(_compute_chunk_start_states(chunks_df)), _CHUNK_KEY, "left"
    )
    part_schema = "file long, split long, chunk long, place long, last boolean, depth long, data binary"
    parts_df = stage(
        state_df.mapInArrow(_make_chunk_splitter(syntax), part_schema), **ZSTD_OPTIONS
    )

    offset_sql = f"coalesce(sum(place) OVER ({_CHUNK_WINDOW_SQL} {PRECEDING_ROWS_FRAME}), 0) AS before"
    numbered_df = parts_df.join(
        stage(parts_df.filter("last").selectExpr(*_CHUNK_KEY, offset_sql)),
        _CHUNK_KEY,
        "left",
    ).selectExpr(
        "*",
        "before + place AS piece_no",
        "string(data) AS text",
        "place > 0 AND NOT last AS whole",
    )
    concatenated_text = F.expr(
        "array_join(sort_array(collect_list(struct(split, chunk, text))).text, '') AS text"
    )
    fragments_by_piece = numbered_df.filter("NOT whole").groupBy("file", "piece_no")
    reassembled_df = fragments_by_piece.agg(
        concatenated_text, F.expr("min_by(depth, struct(split, chunk)) AS depth")
    )
    return (
        numbered_df.filter("whole").select(reassembled_df.columns).union(reassembled_df)
    )


def find_odd_length_runs(
    data: np.ndarray, character: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end offsets of each odd-length run of a character."""
    run_bounds = np.flatnonzero(
        np.diff(data == ord(character), prepend=False, append=False)
    )
    starts, ends = run_bounds[::2], run_bounds[1::2]
    return starts[(ends - starts) % 2 == 1], ends[(ends - starts) % 2 == 1]


def _make_chunker(syntax: SplitSyntax, chunk_bytes: int) -> Callable:
    """Return a function that joins lines into chunks, restoring the separator before all but a file's first line."""
    separator = syntax.separator.encode()

    def build_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_ids, current_split = count(), None
        for batch in batches:
            file = batch["file"].to_numpy()
            split = batch["split"].to_numpy()
            lines = batch["data"].cast(pa.binary())
            size_bucket = (
                np.cumsum(pc.binary_length(lines).to_numpy() + 1) // chunk_bytes
            )
            chunk_starts = (
                np.flatnonzero(np.diff([file, split, size_bucket]).any(axis=0)) + 1
            )
            for start, end in pairwise([0, *chunk_starts.tolist(), len(lines)]):
                data = pc.binary_join(
                    pa.ListArray.from_arrays([start, end], lines), separator
                )[0].as_py()
                if split[start] > 0 or current_split == (file[start], 0):
                    data = separator + data
                current_split = file[start], split[start]
                scans = [
                    syntax.scan(np.frombuffer(data, np.uint8), quoted)
                    for quoted in (False, True)
                ]
                transitions = [bool(quoted) for quoted, _, _ in scans], [
                    int(deltas.sum()) for _, _, deltas in scans
                ]
                columns = [
                    [value]
                    for value in (*current_split, next(chunk_ids), data, *transitions)
                ]
                yield pa.record_batch(
                    columns, [*_CHUNK_KEY, "data", "ends_quoted", "descent"]
                )

    return build_chunks


def _compute_chunk_start_states(chunks_df: DataFrame) -> DataFrame:
    """Compute the quote state (`quoted`) and nesting `depth` at the start of each chunk.

    A chunk either preserves the quote state, toggles it, or resets it to a fixed value. The state after a chunk is
    therefore the value of the last reset, flipped once for each toggle since.
    """
    toggles_sql = (
        f"count_if(ends_quoted[0] AND NOT ends_quoted[1]) OVER ({_CHUNK_WINDOW_SQL})"
    )
    reset_sql = f"last(if(ends_quoted[0] = ends_quoted[1], int(ends_quoted[0]) + swaps, NULL), true) OVER ({_CHUNK_WINDOW_SQL})"
    depth_sql = (
        f"sum(descent[int(quoted)]) OVER ({_CHUNK_WINDOW_SQL} {PRECEDING_ROWS_FRAME})"
    )
    return (
        chunks_df.selectExpr("* EXCEPT (data)", f"{toggles_sql} AS swaps")
        .selectExpr("*", f"(coalesce({reset_sql}, 0) + swaps) % 2 = 1 AS leaves_quoted")
        .selectExpr(
            "*", f"lag(leaves_quoted, 1, false) OVER ({_CHUNK_WINDOW_SQL}) AS quoted"
        )
        .selectExpr(*_CHUNK_KEY, "quoted", f"coalesce({depth_sql}, 0) AS depth")
    )


def _make_chunk_splitter(syntax: SplitSyntax) -> Callable:
    """Return a function that splits chunks at their boundaries. `place` is a part's 0-based index within its chunk."""

    def split_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (row for batch in batches for row in batch.to_pylist()):
            _, token_offsets, deltas = syntax.scan(
                np.frombuffer(chunk["data"], np.uint8), chunk["quoted"]
            )
            depths = chunk["depth"] + np.cumsum(deltas, dtype=np.int64)
            is_boundary = np.maximum(depths, depths - deltas) <= syntax.deepest
            bounds = np.concatenate(
                [[0], token_offsets[is_boundary], [len(chunk["data"])]]
            ).astype(np.int32)
            indices = np.arange(len(bounds) - 1)
            data = pa.Array.from_buffers(
                pa.binary(),
                len(indices),
                [None, *map(pa.py_buffer, (bounds, chunk["data"]))],
            )
            columns = {name: np.full(len(indices), chunk[name]) for name in _CHUNK_KEY}
            columns |= {
                "place": indices,
                "last": indices == indices[-1],
                "depth": np.append(0, depths[is_boundary]),
            }
            yield pa.record_batch(columns | {"data": data})

    return split_chunks
