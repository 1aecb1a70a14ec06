"""Passage-level deduplication using sliding windows ("runs") of consecutive sentences.

Sentences range from one word to a hundred, so a fixed sentence count would treat "Yes. No. Why?" as a passage. A run
therefore extends until it meets both a minimum sentence count and a minimum word count. Sparsely punctuated text, such
as a transcript or a legal clause, qualifies on word count alone. Every sentence starts one run and ends another, so
any duplicate span of at least that size is fully covered.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.functions.ragged import pack_structs
from wayline.llm import corpus
from wayline.llm.batches import make_row_udf, make_batch_udf, struct_list_type
from wayline.llm.words import SpanHasher, Words
from wayline.sources.scratch import stage

_RUNS_TYPE = struct_list_type(run=pa.int64(), start=pa.int32(), end=pa.int32())
_DEDUP_RESULT_TYPE = pa.struct(
    {"text": pa.string(), "removed": struct_list_type(start=pa.int32(), end=pa.int32())}
)


def dedup_passages(
    docs: DataFrame,
    *,
    min_sentences: int = 2,
    min_words: int = 20,
    enough_words: int = 40
) -> DataFrame:
    """Remove sentences belonging to a run that occurs earlier in the corpus, keeping every row of `docs`.

    A run has at least `min_sentences` sentences and `min_words` words, or `enough_words` words in fewer sentences.
    Runs are compared by a 64-bit hash of their words, ignoring case and punctuation. Occurrences are ordered by
    `doc_id` (nulls first), then by offset in the text. Different texts sharing an id are ordered by their hash. Rows
    with the same id and text count as one document: all are kept and get the same result.

    `removed` lists the half-open code point ranges removed from the original text, and `n_removed` is their total
    length. Existing columns with these names are overwritten. Texts that are null, empty or too short for a run are
    unchanged. Texts are never truncated, and an empty corpus returns no rows.
    """
    hash_runs_udf = make_batch_udf(
        lambda texts: _hash_sentence_runs(
            texts, min_sentences, min_words, max(enough_words, min_words)
        ),
        _RUNS_TYPE,
    )
    runs = corpus.select_texts(docs).select("doc", F.inline(hash_runs_udf("text")))
    # Count first: partial aggregation in each task reduces a run found in most documents to one row before the join.
    duplicate_runs = stage(
        runs.groupBy("run").count().filter("count > 1").select("run")
    )
    occurrences = stage(runs.join(duplicate_runs, "run", "left_semi"))
    first_occurrences = stage(
        occurrences.groupBy("run").agg(F.expr("min(struct(doc, start)) AS first"))
    )
    later_occurrences = occurrences.join(first_occurrences, "run").filter(
        "struct(doc, start) > first"
    )
    duplicate_ranges = later_occurrences.groupBy("doc").agg(
        F.expr("collect_set(array(start, end)) AS covered")
    )

    rows = corpus.join_findings(docs, duplicate_ranges)
    rows = rows.withColumn(
        "cut",
        make_row_udf(_remove_ranges, _DEDUP_RESULT_TYPE)(
            F.expr("IF(covered IS NULL, '', text)"), "covered"
        ),
    )
    return corpus.unpack_rows(
        rows,
        text="IF(covered IS NULL, row.text, cut.text)",
        n_removed="aggregate(cut.removed, 0L, (total, span) -> total + span.end - span.start)",
        removed="cut.removed",
    )


def _hash_sentence_runs(
    texts: list[str], min_sentences: int, min_words: int, enough_words: int
) -> pa.Array:
    words = Words(texts)
    bounds, text_idx, start, end = words.sentences()
    sentence_idx = np.arange(len(text_idx))
    min_last, max_last = (
        np.searchsorted(bounds, bounds[:-1] + n_words) - 1
        for n_words in (min_words, enough_words)
    )
    run_last = np.clip(sentence_idx + min_sentences - 1, min_last, max_last)
    run_first = np.searchsorted(run_last, sentence_idx, side="right") - 1
    needs_extra_run = (run_first >= 0) & (run_last[run_first] != sentence_idx)
    first = np.concatenate([sentence_idx, run_first[needs_extra_run]])
    last = np.concatenate([run_last, sentence_idx[needs_extra_run]])

    valid_idx = np.flatnonzero(
        (last < len(text_idx))
        & (text_idx[first] == text_idx[np.minimum(last, len(text_idx) - 1)])
    )
    valid_idx = valid_idx[np.argsort(first[valid_idx], kind="stable")]
    first, last = first[valid_idx], last[valid_idx]
    hashes = SpanHasher(words.hashes)(bounds[first], bounds[last + 1])
    text_offsets = np.searchsorted(text_idx[first], np.arange(len(texts) + 1))
    return pack_structs(text_offsets, run=hashes, start=start[first], end=end[last])


def _remove_ranges(
    text: str, covered: list[list[int]] | None
) -> tuple[str, list[tuple[int, int]]]:
    """Return the text without the `covered` ranges, plus the merged ranges that were removed.

    A line's trailing newline is preserved if the start of that line is kept.
    """
    merged = []
    for start, end in sorted(covered or []):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    removed = [
        (start, end - (start > 0 and text[start - 1] != "\n" == text[end - 1]))
        for start, end in merged
    ]
    offsets = [0, *(offset for span in removed for offset in span), len(text)]
    return (
        "".join(text[start:end] for start, end in zip(offsets[::2], offsets[1::2])),
        removed,
    )
