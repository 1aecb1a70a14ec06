"""Line-level deduplication across documents, using an index that supports incremental inserts and deletes.

Exact tables track which documents contain each line and how many there are. Cuckoo filters hold the lines whose count
has reached the threshold, so most lines need no lookup; every filter hit is verified against the counts. The stored
texts are never modified, so deleting documents from the index restores the lines that were dropped because of them.

Texts are split on line feeds. A line's key is its 128-bit digest after stripping leading and trailing ASCII whitespace
and lower-casing A-Z.
"""

from dataclasses import dataclass, replace
from struct import Struct

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from wayline.llm import corpus
from wayline.llm.batches import make_row_udf, struct_list_type
from wayline.llm.cuckoo import BROADCAST_BYTES, KEY_COLUMNS, ShardedFilter
from wayline.operators.frames import null_safe_join, let
from wayline.sources.scratch import stage


@dataclass(frozen=True)
class LineIndex:
    """An index of the lines in a set of documents. Updates return a new index and write only the affected data.

    `references` has one row per key and `doc_id`. `counts` has each key's `n_docs` and `keeper`, the largest of those
    ids. Documents are counted by id: rows with the same id are one document, and null is the lowest id.
    """

    references: DataFrame
    counts: DataFrame
    repeated: ShardedFilter
    min_chars: int
    min_docs: int

    @classmethod
    def of(
        cls, docs: DataFrame, *, min_chars: int = 20, min_docs: int = 3
    ) -> "LineIndex":
        """Index the lines with at least `min_chars` code points after stripping. Lines found in at least `min_docs`
        documents count as duplicates."""
        references = stage(_get_line_references(docs, min_chars))
        counts = stage(_count_references(references))
        return cls(
            references,
            counts,
            ShardedFilter.of(counts.filter(f"n_docs >= {min_docs}")),
            min_chars,
            min_docs,
        )

    def insert(self, docs: DataFrame) -> "LineIndex":
        """Return a new index with `docs` added. Inserts are idempotent; delete a document first to replace its text."""
        incoming_refs = stage(_get_line_references(docs, self.min_chars))
        join_keys = [*KEY_COLUMNS, "doc_id"]
        # Semi-join first, so that a small batch scans the index without shuffling it.
        existing_refs = null_safe_join(
            self.references, incoming_refs, join_keys, "left_semi"
        )
        new_refs = stage(
            null_safe_join(incoming_refs, existing_refs, join_keys, "left_anti")
        )
        added_counts = stage(_count_references(new_refs))
        old_counts = self.counts.join(added_counts, KEY_COLUMNS, "left_semi").toDF(
            *KEY_COLUMNS, "n_before", "kept_before"
        )
        updates = added_counts.join(old_counts, KEY_COLUMNS, "left").fillna(
            {"n_before": 0}
        )
        merge_exprs = (
            "n_before + n_docs AS n_docs",
            "greatest(keeper, kept_before) AS keeper",
        )
        return self._updated(
            self.references.unionByName(new_refs),
            updates.selectExpr(*KEY_COLUMNS, "n_before", *merge_exprs),
        )

    def delete(self, doc_ids: DataFrame) -> "LineIndex":
        """Return a new index without the documents with these `doc_id` values. Unknown ids are ignored."""
        ids = stage(doc_ids.select("doc_id").distinct())
        keys = stage(
            null_safe_join(self.references, ids, ["doc_id"], "left_semi")
            .select(*KEY_COLUMNS)
            .distinct()
        )
        remaining_refs = null_safe_join(self.references, ids, ["doc_id"], "left_anti")
        old_counts = self.counts.join(keys, KEY_COLUMNS, "left_semi").selectExpr(
            *KEY_COLUMNS, "n_docs AS n_before"
        )
        new_counts = _count_references(
            stage(remaining_refs.join(keys, KEY_COLUMNS, "left_semi"))
        )
        return self._updated(
            remaining_refs,
            old_counts.join(new_counts, KEY_COLUMNS, "left").fillna({"n_docs": 0}),
        )

    def dedup(
        self, docs: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
    ) -> DataFrame:
        """Remove duplicate lines from the `text` of each row, keeping each such line only in its `keeper` document.

        Adds `n_lines`, the original line count, and `n_dropped`, the number removed, overwriting columns with those
        names. A null or empty text counts as one empty line and is unchanged. Long texts are not truncated, duplicate
        rows are preserved and get the same result, and empty input returns no rows.
        """
        candidates = self.repeated.screen(
            _hash_lines(docs, self.min_chars), broadcast_bytes
        )
        duplicates = candidates.join(
            self.counts.filter(f"n_docs >= {self.min_docs}"), KEY_COLUMNS
        )
        lines_to_drop = (
            duplicates.filter("NOT doc.doc_id <=> keeper")
            .groupBy("doc")
            .agg(F.collect_set("line").alias("dropped"))
        )
        df = let(corpus.join_findings(docs, lines_to_drop), lines=r"split(text, '\n')")
        retained_lines = "transform(array_except(sequence(0, size(lines) - 1), dropped), line -> lines[line])"
        return corpus.unpack_rows(
            df,
            text=rf"IF(dropped IS NULL, row.text, array_join({retained_lines}, '\n'))",
            n_lines="bigint(size(lines))",
            n_dropped="bigint(coalesce(array_size(dropped), 0))",
        )

    def save(self, path: str) -> None:
        """Write the index, including all updates, to a new directory. Settings are written last to mark it complete."""
        settings_sql = f"{self.min_chars} AS min_chars, {self.min_docs} AS min_docs, {self.repeated.n_shards} AS n_shards"
        settings = self.counts.sparkSession.sql(f"SELECT {settings_sql}")
        tables = {
            "references": self.references,
            "counts": self.counts,
            "filters": self.repeated.shards,
        }
        for name, table in (tables | {"settings": settings}).items():
            table.write.parquet(f"{path}/{name}.parquet")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LineIndex":
        min_chars, min_docs, n_shards = corpus.read(spark, path, "settings").first()
        references, counts, filters = (
            corpus.read(spark, path, name)
            for name in ("references", "counts", "filters")
        )
        return cls(
            references, counts, ShardedFilter(filters, n_shards), min_chars, min_docs
        )

    def _updated(self, references: DataFrame, updates: DataFrame) -> "LineIndex":
        """Apply the count updates, and update the filters for keys that crossed `min_docs` in either direction."""
        updates = stage(updates)
        is_duplicate = f"n_docs >= {self.min_docs}"
        counts = self.counts.join(updates, KEY_COLUMNS, "left_anti").unionByName(
            updates.filter("n_docs > 0").drop("n_before")
        )
        filter_changes = updates.filter(
            f"({is_duplicate}) != (n_before >= {self.min_docs})"
        ).selectExpr(*KEY_COLUMNS, f"{is_duplicate} AS added")
        updated_filter = self.repeated.updated(
            filter_changes, counts.filter(is_duplicate)
        )
        return replace(
            self, references=references, counts=counts, repeated=updated_filter
        )


def dedup_lines(
    docs: DataFrame, *, min_chars: int = 20, min_docs: int = 3
) -> DataFrame:
    """Index a corpus and remove its duplicate lines in a single call; see `LineIndex.dedup`."""
    return LineIndex.of(docs, min_chars=min_chars, min_docs=min_docs).dedup(docs)


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return `doc`, the `line` number and the key of each line with at least `min_chars` code points once stripped."""

    def compute_line_keys(text: str) -> list[tuple[int, int, int]]:
        unpack_digest = Struct("<qq").unpack
        lines = enumerate(map(bytes.strip, text.encode().lower().split(b"\n")))
        return [
            (i, *unpack_digest(xxh3_128_digest(line)))
            for i, line in lines
            if len(line.decode()) >= min_chars
        ]

    line_keys_udf = make_row_udf(
        compute_line_keys,
        struct_list_type(line=pa.int32(), high=pa.int64(), low=pa.int64()),
    )
    return corpus.select_texts(docs).select("doc", F.inline(line_keys_udf("text")))


def _get_line_references(docs: DataFrame, min_chars: int) -> DataFrame:
    return _hash_lines(docs, min_chars).select(*KEY_COLUMNS, "doc.doc_id").distinct()


def _count_references(references: DataFrame) -> DataFrame:
    return references.groupBy(*KEY_COLUMNS).agg(
        F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper")
    )
