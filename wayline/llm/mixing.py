"""Mix sources to target weights, using fixed-size token blocks apportioned by the Sainte-Laguë method.

Each source is one token stream: its documents in seeded random order, repeated once per epoch and split into blocks.
Its k-th block allocation (`claim`) has the quotient target / (2k + 1). The highest quotients fill the first shard, the
next highest the second, and so on. This gives every shard integer quotas and keeps the sources in proportion in any
prefix of the shards. The quotas are then filled by sampling blocks in seeded random order, exhausting one epoch before
starting the next. Allocation stops at a source's target, where its last block is truncated, so even a source smaller
than one block gets its share.

Tokens are delimited by ASCII whitespace. Neither documents nor sources are collected to the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.llm import corpus
from wayline.llm.corpus import WHITESPACE
from wayline.operators.frames import PRECEDING_ROWS_FRAME, collect_aggregates, let
from wayline.operators.ordering import sort_and_number_rows
from wayline.session import get_shuffle_partitions
from wayline.sources.scratch import stage

# Wrapping the source in a struct makes it a null-safe join key.
_POOL = "struct(source) AS pool"
_BLOCKS_PER_RANGE = 4096
# Blocks are exploded from a few rows, so the planner underestimates their size and would otherwise broadcast them.
_SHUFFLE_JOIN_HINT = "merge"


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan produced by `mix_sources`."""

    layout: DataFrame
    shard_quotas: DataFrame
    pieces: DataFrame

    def quotas(self) -> DataFrame:
        """Return `n_blocks` per `shard` and `source`."""
        return self.shard_quotas.select("shard", "pool.source", "n_blocks")

    def usage(self) -> DataFrame:
        """Return token usage per input row: `doc_id`, `size`, its source's `source_size` and `target`, the number of
        tokens sampled (`taken`) and `source`."""
        join_keys = ["pool", "start", "size"]
        sampled_counts = self.pieces.groupBy(*join_keys).agg(
            F.sum("n_tokens").alias("taken")
        )
        return self.layout.join(sampled_counts, join_keys, "left").selectExpr(
            "doc.doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "pool.source",
        )

    def passages(self, docs: DataFrame) -> DataFrame:
        """Return the mixed dataset: one row of `docs` per segment in a sampled block, with that segment as `text`.

        `shard`, `source` and `block` identify the block, and `slot` is the segment's token offset within it. `epoch`,
        `first_token` and `n_tokens` locate the segment in the input. Existing columns with these names are overwritten.
        """
        fields = ("shard", "block", "slot", "epoch", "first_token", "n_tokens")
        segments = F.collect_list(F.struct(*fields)).alias("parts")
        doc_segments = self.pieces.groupBy("doc", "pool", "start").agg(segments)
        df = corpus.pack_rows(docs).selectExpr("*", "struct(row.source) AS pool")
        df = corpus.deduplicate_packed_rows(df, "pool").join(
            doc_segments, ["doc", "pool"]
        )
        df = let(
            df,
            tokens=f"regexp_extract_all(row.text, r'[^{WHITESPACE}]+[{WHITESPACE}]*', 0)",
        )
        segment_texts = "transform(parts, p -> array_join(slice(tokens, int(p.first_token) + 1, int(p.n_tokens)), ''))"
        row_without_text = F.col("row").withField("text", F.lit("")).alias("row")
        df = df.select(
            row_without_text, "parts", F.expr(f"{segment_texts} AS cut")
        ).selectExpr("row", "inline(arrays_zip(parts, cut))")
        return corpus.unpack_rows(
            df, text="cut", **{name: f"parts.{name}" for name in fields}
        )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    ratio: float = 1.0,
    max_epochs: int = 2,
    block_tokens: int = 128,
    shard_blocks: int = 8192,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `docs` (`doc_id`, `text`, `source`) according to `weights` (`source`, `weight`).

    The token budget is `ratio` times the corpus size. Each source is capped at `max_epochs` times its size, and the
    excess is redistributed to the others by weight. Each source gets its target, rounded to whole tokens. The plan is
    deterministic for given rows and seed, regardless of partitioning.

    A null source is treated as a regular value. Sources without a positive weight contribute nothing, and duplicate
    weights are summed. Null and empty texts have size 0, a long text spans many blocks, and duplicate rows each count.
    Tied quotients go to the source that sorts first, nulls first. An empty corpus gives an empty mix.
    """
    size = F.expr(
        f"bigint(regexp_count(coalesce(text, ''), r'[^{WHITESPACE}]+')) AS size"
    )
    sizes = stage(corpus.select_texts(docs, F.expr(_POOL), size).drop("text"))
    targets = _compute_token_targets(sizes, weights, ratio, max_epochs)
    blocks = _generate_blocks(targets, max_epochs, block_tokens)
    quotas = stage(_compute_shard_quotas(blocks, block_tokens, shard_blocks))

    hashed = sizes.withColumn("draw", F.xxhash64(F.lit(seed), "doc"))
    layout = stage(
        _with_running_total(hashed, ["pool"], "size", ["doc"], "start").join(
            targets, "pool"
        )
    )
    sampled_blocks = _sample_blocks(
        blocks, quotas, max_epochs, block_tokens, seed
    ).hint(_SHUFFLE_JOIN_HINT)
    segments = (
        _split_docs_by_block(layout, max_epochs, block_tokens)
        .join(sampled_blocks, ["pool", "block"])
        .filter("slot < room")
    )
    return MixPlan(
        layout,
        quotas,
        segments.withColumn("n_tokens", F.expr("least(n_tokens, room - slot)")),
    )


def cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign weights by cycling through `pattern` over the sources in code point order, nulls last."""
    sources = sort_and_number_rows(
        docs.selectExpr("source", "source IS NULL AS last").distinct(),
        ["last", "source"],
    )
    weights = F.lit([float(weight) for weight in pattern])
    return sources.select(
        "source", weights[(F.col("row_no") - 1) % len(pattern)].alias("weight")
    )


def _compute_token_targets(
    sizes: DataFrame, weights: DataFrame, ratio: float, max_epochs: int
) -> DataFrame:
    """Compute `source_size` and `target` per source by water-filling: raise the tokens per unit of weight until no
    more sources reach their cap."""
    positive_weights = weights.filter("weight > 0 AND NOT isnan(weight)")
    source_weights = positive_weights.groupBy(F.expr(_POOL)).agg(
        F.sum("weight").alias("weight")
    )
    totals = (
        sizes.groupBy("pool")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "pool", "left")
    )
    sources = stage(
        totals.selectExpr(
            "pool", "source_size", "coalesce(double(weight), 0) AS weight"
        )
    )
    tokens_per_weight, n_capped = 0.0, -1
    while True:
        is_capped = f"{max_epochs} * source_size <= {tokens_per_weight!r}D * weight"
        stats = collect_aggregates(
            sources,
            n_spent=f"count_if({is_capped})",
            tokens=f"{ratio!r}D * sum(source_size) - {max_epochs} * sum(IF({is_capped}, source_size, 0))",
            weight=f"sum(IF({is_capped}, 0, weight))",
        )
        if stats["n_spent"] <= n_capped or not stats["weight"]:
            target = f"least({max_epochs} * source_size, {tokens_per_weight!r}D * weight) AS target"
            return sources.selectExpr("pool", "source_size", target)
        tokens_per_weight = stats["tokens"] / stats["weight"]
        n_capped = stats["n_spent"]


def _generate_blocks(
    targets: DataFrame, max_epochs: int, block_tokens: int
) -> DataFrame:
    """Generate one row per `block` of each stream. Block ranges are repartitioned before being exploded, so a large
    source is spread over many tasks."""
    last_block = f"({max_epochs} * source_size - 1) DIV {block_tokens} AS last"
    streams = targets.filter("target > 0").selectExpr("*", last_block)
    ranges = streams.selectExpr(
        "*", f"explode(sequence(0L, last, {_BLOCKS_PER_RANGE}L)) AS first"
    )
    return ranges.repartition(
        get_shuffle_partitions(targets.sparkSession), "pool", "first"
    ).selectExpr(
        *targets.columns,
        f"explode(sequence(first, least(last, first + {_BLOCKS_PER_RANGE - 1}))) AS block",
    )


def _compute_shard_quotas(
    blocks: DataFrame, block_tokens: int, shard_blocks: int
) -> DataFrame:
    """Rank block allocations by descending quotient and count them per shard and source."""
    within_target = blocks.filter(f"block * {block_tokens} < rint(target)")
    allocations = within_target.selectExpr(
        "pool", "block AS claim", "-target / (2 * block + 1) AS falling"
    )
    ranked = sort_and_number_rows(allocations, ["falling", "pool"])
    return ranked.groupBy(
        F.expr(f"(row_no - 1) DIV {shard_blocks} AS shard"), "pool"
    ).agg(F.min("claim").alias("first_claim"), F.count("*").alias("n_blocks"))


def _sample_blocks(
    blocks: DataFrame, quotas: DataFrame, max_epochs: int, block_tokens: int, seed: int
) -> DataFrame:
    """Return each sampled block with its `shard` and its source's remaining token budget (`room`). Blocks are sampled
    epoch by epoch, and a stream's final partial block comes last."""
    epoch_start = f"block * {block_tokens} DIV source_size * source_size"
    is_partial = f"(block + 1) * {block_tokens} > {max_epochs} * source_size"
    rank_offset = f"IF({is_partial}, block, ({epoch_start} + {block_tokens - 1}) DIV {block_tokens}) AS n_earlier"
    hashed = blocks.selectExpr(
        "pool", "block", "target", rank_offset, f"xxhash64({seed}, pool, block) AS draw"
    )
    ranked = _with_running_total(hashed, ["pool", "n_earlier"], "1", ["block"], "place")
    allocations = quotas.selectExpr(
        "pool",
        "shard",
        "explode(sequence(first_claim, first_claim + n_blocks - 1)) AS claim",
    )
    remaining_tokens = f"bigint(rint(target)) - claim * {block_tokens} AS room"
    candidates = ranked.selectExpr(
        "pool", "block", "n_earlier + place AS claim", remaining_tokens
    )
    return candidates.join(
        allocations.hint(_SHUFFLE_JOIN_HINT), ["pool", "claim"]
    ).drop("claim")


def _split_docs_by_block(
    layout: DataFrame, max_epochs: int, block_tokens: int
) -> DataFrame:
    """Split each document into one segment per block that it overlaps."""
    doc_epochs = layout.filter("size > 0").selectExpr(
        "*", f"explode(sequence(0, {max_epochs - 1})) AS epoch"
    )
    doc_epochs = doc_epochs.selectExpr(
        "doc", "pool", "start", "size", "epoch", "epoch * source_size + start AS origin"
    )
    block_range = (
        f"sequence(origin DIV {block_tokens}, (origin + size - 1) DIV {block_tokens})"
    )
    return doc_epochs.selectExpr("*", f"explode({block_range}) AS block").selectExpr(
        "* EXCEPT (origin)",
        f"greatest(origin - block * {block_tokens}, 0) AS slot",
        f"greatest(block * {block_tokens} - origin, 0) AS first_token",
        f"least((block + 1) * {block_tokens} - origin, size) - first_token AS n_tokens",
    )


def _with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    amount: str,
    tiebreakers: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add the exclusive running total of `amount` within each group of `keys`, ordered by the 64-bit hash `draw`.

    To avoid skew, the leading hash bits split each group into evenly sized buckets, and only the bucket totals are
    combined in a single task.
    """
    bucket_bits = get_shuffle_partitions(df.sparkSession).bit_length() + 1
    bucketed = df.withColumn("band", F.shiftright("draw", 64 - bucket_bits))
    keys_sql = ", ".join(keys)
    totals = bucketed.groupBy(*keys, "band").agg(F.expr(f"sum({amount}) AS total"))
    bucket_offset = f"sum(total) OVER (PARTITION BY {keys_sql} ORDER BY band {PRECEDING_ROWS_FRAME}) AS before_band"
    local_sum = f"sum({amount}) OVER (PARTITION BY {keys_sql}, band ORDER BY draw, {', '.join(tiebreakers)} {PRECEDING_ROWS_FRAME})"
    joined = bucketed.join(
        totals.selectExpr(*keys, "band", bucket_offset).hint(_SHUFFLE_JOIN_HINT),
        [*keys, "band"],
    )
    return joined.selectExpr(
        *df.drop("draw").columns,
        f"coalesce(before_band, 0) + coalesce({local_sum}, 0) AS {output_col}",
    )
