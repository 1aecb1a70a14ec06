"""Build chat transcripts from email and forum messages without reply headers by matching quoted text.

Input rows have `message_id`, `sent` (any sortable type), `role` and `text`. Quotes are matched sentence by sentence,
ignoring case, punctuation and line breaks, so rewrapped text still matches. A sentence with no full match may have
been trimmed, so it is looked up by a word shingle taken from its middle.
"""

import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.functions.ragged import pack_structs
from wayline.llm import corpus
from wayline.llm.batches import make_batch_udf, struct_list_type
from wayline.llm.words import SpanHasher, Words
from wayline.operators.frames import PRECEDING_ROWS_FRAME
from wayline.operators.ordering import sort_and_number_rows
from wayline.operators.skew import lookup_join
from wayline.session import get_shuffle_partitions
from wayline.sources.scratch import stage, stage_and_clean_up

_QUOTE_MARKS = re.compile(r"(?: {0,3}>)++ ?")
_ATTRIBUTION = re.compile(r"(?:wrote|writes|schrieb[^:]{0,80}|a écrit ?|escribió):\s*$")
_FORWARD = re.compile(r"\s*-{2,} ?(?:Original|Forwarded) [Mm]essage ?-{2,}\s*")
_HEADER = re.compile(r"(?:From|Sent|Date|To|Cc|Subject): ")
_FENCE = "```"

_SHINGLE_WORDS = (4, 8, 16)

_PASSAGES_TYPE = struct_list_type(
    level=pa.int32(), passage=pa.int64(), n_words=pa.int32(), shingle=pa.int64()
)
_PARSED_MESSAGE_TYPE = pa.struct(
    {"body": pa.string(), "outer": _PASSAGES_TYPE, "nested": _PASSAGES_TYPE}
)
_CHAT_TURN_SQL = "concat('<|im_start|>', role, '\\n', content, '<|im_end|>\\n')"


def thread_messages(messages: DataFrame, *, min_share: float = 0.3) -> DataFrame:
    """Return each message with its position in a reply tree and its `body`, the text without quotes or attributions.

    The source of a quoted sentence is the latest earlier message containing it unquoted. The `parent` is the source of
    the rarest sentences in the outermost quote, so a mailing list footer cannot outweigh a question. Ties are broken
    by word count, then recency. At least `min_share` of the quote must have a source, with each word weighted inversely
    to the number of messages containing its sentence unquoted. Otherwise the next deeper `quote_level` is tried, which
    keeps a thread connected when a message is missing.

    `number` is a sequence number ordered by `sent` (nulls first), then id. `parent`, `thread` (the root) and `branch`
    refer to these numbers. The first reply continues its parent's branch, and each later reply starts a new one.
    `depth` is 0 at the root. Identical rows are deduplicated; rows that only share an id are separate messages. Null
    text is treated as empty, and a message with no matching quotes starts a thread. Texts are never truncated, extra
    columns are ignored, and empty input returns no rows.
    """
    sanitized = messages.select(
        "message_id", "sent", "role", corpus.sanitize_text("text")
    )
    message_key = F.expr("struct(sent, message_id, xxhash64(role, text)) AS message")
    parsed = stage(
        sanitized.select(
            message_key,
            "role",
            F.inline(
                F.array(make_batch_udf(_parse_messages, _PARSED_MESSAGE_TYPE)("text"))
            ),
        )
    )
    tree_positions = stage_and_clean_up(lambda: _places(parsed, min_share))
    ranked = parsed.selectExpr(
        "*", "row_number() OVER (PARTITION BY message ORDER BY role) AS copy"
    )
    columns = (
        "number",
        "parent",
        "quote_level",
        "thread",
        "branch",
        "depth",
        "role",
        "body",
    )
    return (
        ranked.filter("copy = 1")
        .join(tree_positions, "message")
        .select("message.message_id", *columns)
    )


def build_chat_turns(threaded: DataFrame) -> DataFrame:
    """Convert each branch from `thread_messages` into a conversation with one row per turn.

    The output columns are `thread`, `branch`, `depth` (the turn order), `replies_to` (the parent's message number),
    `message_id`, `role`, `content` and `chat` (the turn formatted as ChatML).

    Every message appears in exactly one conversation, untruncated. A null role defaults to 'user', and ChatML markers
    in the text are escaped by inserting a space. Extra columns are ignored, and empty input returns no rows.
    """
    escape_markers = "replace({}, '<|im_', '<| im_')".format
    turn_exprs = (
        escape_markers("coalesce(role, 'user')") + " AS role",
        escape_markers("body") + " AS content",
    )
    turns = threaded.selectExpr(
        "thread", "branch", "depth", "parent AS replies_to", "message_id", *turn_exprs
    )
    return turns.withColumn("chat", F.expr(_CHAT_TURN_SQL))


def build_transcripts(threaded: DataFrame, *, max_turns: int) -> DataFrame:
    """Aggregate `build_chat_turns` output into `message_ids`, `turns` and `chat`, with one training example per row.
    Conversations are split into a new `part` whenever `depth` reaches a multiple of `max_turns`.
    """
    grouped = build_chat_turns(threaded).groupBy(
        "thread", "branch", F.expr(f"depth DIV {max_turns} AS part")
    )
    sorted_replies = F.expr(
        "sort_array(collect_list(struct(depth, replies_to, message_id, role, content, chat))) AS replies"
    )
    return grouped.agg(sorted_replies).selectExpr(
        "* EXCEPT (replies)",
        "replies[0].replies_to AS replies_to",
        "replies.message_id AS message_ids",
        "arrays_zip(replies.role, replies.content) AS turns",
        "array_join(replies.chat, '') AS chat",
    )


def quote_levels(text: str) -> list[tuple[int, str]]:
    """Return `(quote level, content)` for each line of a message, with quote markers stripped.

    Everything below an "Original Message" separator is one level deeper. The separator, its headers and attributions
    such as "Ann wrote:" before a quote are dropped. Inside a fenced code block, an additional ">" is treated as code.
    """
    lines = []
    forward_depth = 0
    fence_level = None
    in_header = False
    for line in text.replace("\r\n", "\n").split("\n"):
        markers = _QUOTE_MARKS.match(line)
        level, content = (
            (markers[0].count(">"), line[markers.end() :]) if markers else (0, line)
        )
        if fence_level is not None and level > fence_level:
            level, content = fence_level, line
        elif content.lstrip().startswith(_FENCE) and content.count(_FENCE) == 1:
            fence_level = None if fence_level == level else level
        elif fence_level != level:
            fence_level = None
        if _FORWARD.fullmatch(content):
            forward_depth = forward_depth + (level == 0)
            in_header = True
        elif not (in_header := in_header and bool(_HEADER.match(content))):
            lines.append((level + forward_depth, content))

    filtered_lines, next_level = [], 0
    for level, content in reversed(lines):
        if next_level <= level or not _ATTRIBUTION.search(content):
            filtered_lines.append((level, content))
        next_level = level if content.strip() else next_level
    return filtered_lines[::-1]


def _parse_messages(texts: list[str]) -> pa.Array:
    messages = list(map(quote_levels, texts))
    return pa.StructArray.from_arrays(
        [pa.array(map(_extract_body, messages)), *_extract_passages(messages)],
        _PARSED_MESSAGE_TYPE.names,
    )


def _extract_body(message: list[tuple[int, str]]) -> str:
    blocks = groupby(message, key=lambda line: line[0] == 0)
    unquoted_blocks = (
        "\n".join(content for _, content in lines).strip("\n")
        for is_unquoted, lines in blocks
        if is_unquoted
    )
    return "\n\n".join(filter(str.strip, unquoted_blocks))


def _extract_passages(messages: list[list[tuple[int, str]]]) -> Iterator[pa.Array]:
    """Yield two arrays of sentence hashes and quote levels per message: unquoted text plus the outermost quote, then
    nested quotes.

    Within a level, a blank line ends a sentence but a single line break does not. Each quoted sentence gets the longest
    shingle that excludes its first and last words, which may be truncated. It falls back to the shortest shingle, or
    0 if none fits.
    """
    blocks = [
        (message_idx, level, " ".join(content.strip() or "\n" for _, content in lines))
        for message_idx, message_lines in enumerate(messages)
        for level, lines in groupby(message_lines, key=lambda line: line[0])
    ]
    message_idx, level = (
        np.array([block[column] for block in blocks], np.int32) for column in (0, 1)
    )
    words = Words([block[2] for block in blocks])
    bounds, block, _, _ = words.sentences()
    message_idx, level, hasher, n_words = (
        message_idx[block],
        level[block],
        SpanHasher(words.hashes),
        np.diff(bounds),
    )
    width = np.minimum(
        np.take(_SHINGLE_WORDS, np.searchsorted(_SHINGLE_WORDS[1:], n_words - 1)),
        n_words,
    )
    shingle_start = bounds[:-1] + (n_words - width) // 2
    shingle = (
        hasher(shingle_start, shingle_start + width)
        * (level > 0)
        * (n_words >= _SHINGLE_WORDS[0])
    )
    columns = {
        "level": level,
        "passage": hasher(bounds[:-1], bounds[1:]),
        "n_words": n_words,
        "shingle": shingle,
    }
    outermost_level = np.full(len(messages), level.max(initial=0))
    np.minimum.at(outermost_level, message_idx[level > 0], level[level > 0])
    for mask in (
        level <= outermost_level[message_idx],
        level > outermost_level[message_idx],
    ):
        message_offsets = np.searchsorted(
            message_idx[mask], np.arange(len(messages) + 1)
        )
        yield pack_structs(
            message_offsets, **{name: column[mask] for name, column in columns.items()}
        )


def _compute_shingles(bodies: list[str]) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes across all shingle widths."""
    words = Words(bodies)
    grams = map(words.grams, _SHINGLE_WORDS)
    hashes_by_width = (
        np.split(hashes, starts.searchsorted(words.bounds[1:-1]))
        for starts, hashes in grams
    )
    return [
        np.unique(np.concatenate(text_hashes)) for text_hashes in zip(*hashes_by_width)
    ]


def _places(parsed: DataFrame, min_share: float) -> DataFrame:
    """Assign each distinct `message` a `number`, a parent and a position in the reply tree.

    When emails include their full history, nested quotes grow quadratically with thread length. They are therefore
    looked up only for messages whose outermost quote does not resolve to a parent.
    """
    message_numbers = stage(
        sort_and_number_rows(
            parsed.select("message").distinct(), ["message"]
        ).withColumnRenamed("row_no", "number")
    )
    n_messages = message_numbers.count()
    outer_passages = stage(
        parsed.join(message_numbers, "message").selectExpr("number", "inline(outer)")
    )
    bodies = parsed.join(message_numbers, "message").select("number", "body")
    parents = stage_and_clean_up(
        lambda: _resolve_parents(outer_passages, bodies, n_messages, min_share)
    )

    with_nested_quotes = message_numbers.join(
        parsed.filter("size(nested.level) > 0").select("message"),
        "message",
        "left_semi",
    )
    orphans = stage(with_nested_quotes.join(parents, "number", "left_anti"))
    if not orphans.isEmpty():
        nested_passages = stage(
            parsed.join(orphans, "message").selectExpr("number", "inline(nested)")
        )
        sources = outer_passages.filter("level = 0").join(
            nested_passages.select("passage").distinct(), "passage", "left_semi"
        )
        parents = parents.union(
            stage(
                _resolve_parents(
                    nested_passages.unionByName(stage(sources)),
                    bodies,
                    n_messages,
                    min_share,
                )
            )
        )
    return message_numbers.join(parents, "number", "left").join(
        _build_reply_trees(message_numbers, parents), "number"
    )


def _resolve_parents(
    passages: DataFrame, bodies: DataFrame, n_messages: int, min_share: float
) -> DataFrame:
    """Return the `parent` and `quote_level` of each message `number` whose parent can be resolved."""
    quote_sources = stage_and_clean_up(
        lambda: _find_quote_sources(passages, n_messages)
    )
    needs_shingle_lookup = F.expr("parent IS NULL AND shingle != 0")
    if not quote_sources.filter(needs_shingle_lookup).isEmpty():
        quote_shingles = quote_sources.filter(needs_shingle_lookup).selectExpr(
            "number", "level", "shingle AS passage", "n_words", "0L AS shingle"
        )
        body_shingles = bodies.select(
            "number",
            F.explode(
                make_batch_udf(_compute_shingles, pa.list_(pa.int64()))("body")
            ).alias("passage"),
        )
        source_shingles = lookup_join(
            body_shingles,
            quote_shingles.select("passage").distinct(),
            ["passage"],
            "semi",
        ).withColumn("level", F.lit(0))
        shingles = stage(
            quote_shingles.unionByName(source_shingles, allowMissingColumns=True)
        )
        quote_sources = quote_sources.filter(~needs_shingle_lookup).union(
            _find_quote_sources(shingles, n_messages)
        )

    votes = quote_sources.groupBy("number", "level", "parent", "n_speakers").agg(
        F.sum("n_words").alias("n_words")
    )
    best_per_level = votes.groupBy("number", "level").agg(
        F.expr(
            "max(IF(parent IS NULL, NULL, struct(-n_speakers, n_words, parent))).parent AS parent"
        ),
        F.expr(
            "sum(IF(parent IS NULL, 0, n_words / n_speakers)) / sum(n_words / n_speakers) AS share"
        ),
    )
    eligible_parents = best_per_level.filter(
        F.col("parent").isNotNull() & (F.col("share") >= min_share)
    )
    return eligible_parents.groupBy("number").agg(
        F.min_by("parent", "level").alias("parent"), F.min("level").alias("quote_level")
    )


def _find_quote_sources(passages: DataFrame, n_messages: int) -> DataFrame:
    """Return each quoted passage with its latest earlier source as `parent` (or null) and source count as `n_speakers`.

    A common passage such as a greeting can be a hot key, so its occurrences are bucketed by message number range
    (`era`). Most quotes resolve within their own bucket. For the rest, one row per bucket forward-fills the latest
    source.
    """
    bucket_size = n_messages // (4 * get_shuffle_partitions(passages.sparkSession)) + 1
    bucketed = passages.selectExpr(
        "*",
        f"number DIV {bucket_size} AS era",
        "IF(level = 0, number, NULL) AS speaker",
    )
    preceding_window = "PARTITION BY passage, era ORDER BY number RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    quotes = stage(
        bucketed.selectExpr(
            "* EXCEPT (speaker)", f"max(speaker) OVER ({preceding_window}) AS parent"
        ).filter("level > 0")
    )

    sources = bucketed.filter("level = 0")
    unresolved = stage(quotes.filter("parent IS NULL").drop("parent"))
    candidate_sources = lookup_join(
        sources, unresolved.select("passage").distinct(), ["passage"], "semi"
    )
    by_bucket = candidate_sources.unionByName(
        unresolved, allowMissingColumns=True
    ).groupBy("passage", "era")
    previous_source_expr = f"max(last) OVER (PARTITION BY passage ORDER BY era {PRECEDING_ROWS_FRAME}) AS parent"
    forward_filled = by_bucket.agg(F.max("speaker").alias("last")).selectExpr(
        "passage", "era", previous_source_expr
    )
    quote_sources = quotes.filter("parent IS NOT NULL").unionByName(
        stage(unresolved.join(forward_filled, ["passage", "era"]))
    )

    source_counts = (
        sources.groupBy("passage")
        .agg(F.expr("count(DISTINCT number) AS n_speakers"))
        .filter("n_speakers > 1")
    )
    return lookup_join(quote_sources, source_counts, ["passage"], "left").selectExpr(
        "* EXCEPT (passage, era, n_speakers, shingle)",
        "coalesce(n_speakers, 1) AS n_speakers",
        "IF(parent IS NULL, shingle, 0) AS shingle",
    )


def _build_reply_trees(message_numbers: DataFrame, parents: DataFrame) -> DataFrame:
    """Compute `thread`, `branch` and `depth` for each `number` by pointer jumping, doubling the distance each round."""
    first_replies = (
        parents.groupBy("parent")
        .agg(F.min("number").alias("number"))
        .selectExpr("number", "true AS first")
    )
    nodes = message_numbers.join(parents, "number", "left").join(
        first_replies, "number", "left"
    )
    state = stage(
        nodes.selectExpr(
            "number",
            "coalesce(parent, number) AS thread",
            "IF(first, NULL, number) AS branch",
            "bigint(parent IS NOT NULL) AS depth",
            "parent IS NULL AS done",
        )
    )
    while not state.filter("NOT done").isEmpty():
        ancestors = state.selectExpr(
            "number AS thread", "struct(thread, branch, depth, done) AS above"
        )
        with_ancestors = state.filter("NOT done").join(ancestors, "thread")
        update_exprs = (
            "above.thread",
            "coalesce(branch, above.branch)",
            "depth + above.depth",
            "above.done",
        )
        state = stage(
            state.filter("done").union(
                with_ancestors.selectExpr("number", *update_exprs)
            )
        )
    return state.drop("done")
