"""Build the host link graph and propagate trust and distrust scores from seed hosts.

Trust (TrustRank) is personalised PageRank from the trusted seeds, assuming that good hosts link to good hosts
(Gyöngyi, Garcia-Molina and Pedersen, 2004). Distrust (Anti-TrustRank) is the same computation from the blocked
seeds on the reversed graph, since a host controls its outlinks but not its inlinks (Krishnan and Raj, 2006).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.llm import corpus
from wayline.operators.runs import collect_sorted_groups
from wayline.sources.scratch import stage

_WALK_KEYS = ["trusted", "host"]
_STEPS_PER_STAGE = 4
_MAX_HOSTNAME_LENGTH = 253

# Comments and scripts are matched only to skip them. The three `rel` values mark links that are not endorsements.
_LINK = (
    r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"
    r"|<a(?![^<>]*?\srel\s*+=[^<>=]*?\b(?:nofollow|ugc|sponsored)\b)(?=\s)[^<>]*?\shref\s*+=\s*+"
    r"""["']?\s*+(?:https?:)?//([^/?#"'\s<>]++)"""
)


def url_host(url: str) -> Column:
    """Extract the host: the text after the first `://` up to `/`, `?` or `#`, with A-Z lower-cased. Returns an empty
    string if the URL is null or has no `://`."""
    return corpus.ascii_lower(
        F.regexp_extract(corpus.sanitize_text(url), "://([^/?#]*)", 1)
    )


def url_path(url: str) -> Column:
    """Extract the path: the text after the `url_host` up to `?` or `#`."""
    return F.regexp_extract(corpus.sanitize_text(url), "://[^/?#]*+([^?#]*)", 1)


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract distinct (`source`, `target`) host pairs from the links in each page's `html`, excluding self-links."""
    targets = F.array_distinct(
        F.regexp_extract_all(corpus.sanitize_text("html"), F.lit(_LINK), 1)
    )
    links = pages.select(
        url_host("url").alias("source"), F.explode(targets).alias("target")
    )
    links = links.withColumn("target", corpus.ascii_lower("target"))
    return links.filter("source != '' AND target != '' AND source != target").distinct()


def build_domain_links(hosts: DataFrame) -> DataFrame:
    """Build bidirectional links between each `host` and its parent domain, recursively up to the second-level domain.

    These links let the hosts of one site share their scores. IP addresses and overlong hostnames have no parents.
    """
    subdomains = hosts.filter(
        rf"length(host) <= {_MAX_HOSTNAME_LENGTH} AND host RLIKE r'\..*\.[^.0-9][^.]*\z'"
    )
    levels = subdomains.selectExpr(
        "host", r"explode(sequence(2, regexp_count(host, r'\.'))) AS labels"
    )
    child = "substring_index(host, '.', -labels - 1)"
    parent = "substring_index(host, '.', -labels)"
    return levels.selectExpr(
        f"stack(2, {child}, {parent}, {parent}, {child}) AS (source, target)"
    ).distinct()


def compute_host_scores(
    links: DataFrame, seeds: DataFrame, *, damping: float = 0.85, steps: int = 20
) -> DataFrame:
    """Return `host`, `trust` and `distrust` for the hosts that either score reaches within `steps` hops.

    `links` is a materialised table of `source` and `target`. `seeds` has `host` and `trusted` (false if blocked).
    Duplicate rows count once, and rows with a null are skipped. Each seed contributes one unit of score: a host retains
    1 - `damping` of what it receives and splits the rest evenly among its links. Scores are not normalised by the
    number of seeds or hosts, so adding unrelated sites to the graph does not change them.

    To limit skew, a high-degree host's adjacency list is split into chunks processed by different tasks, and its
    incoming contributions are pre-aggregated within each task.
    """
    if not 0 <= damping < 1:
        raise ValueError("The damping must be at least 0 and below 1")
    bidirectional_sql = (
        "stack(2, true, source, target, false, target, source) AS (trusted, host, next)"
    )
    edges = links.dropna(subset=["source", "target"]).selectExpr(bidirectional_sql)
    edge_chunks = collect_sorted_groups(edges, _WALK_KEYS, ["next"]).pieces()
    edge_chunks = stage(
        edge_chunks.selectExpr(
            *_WALK_KEYS, "piece", "items.next AS targets", "total AS degree"
        )
    )

    def sum_scores(df: DataFrame) -> DataFrame:
        return df.groupBy(*_WALK_KEYS).agg(
            F.expr("sum(score) AS score"), F.expr("int(sum(n_pieces)) AS n_pieces")
        )

    seed_scores = (
        seeds.select(_WALK_KEYS)
        .dropna()
        .distinct()
        .selectExpr("*", f"{1 - damping}D AS score", "0 AS n_pieces")
    )
    scores = initial_scores = stage(
        sum_scores(seed_scores.union(edge_chunks.selectExpr(*_WALK_KEYS, "0D", "1")))
    )
    for step in range(1, steps + 1):
        chunk_scores = scores.filter("score > 0 AND n_pieces > 0").selectExpr(
            "*", "explode(sequence(0, n_pieces - 1)) piece"
        )
        joined = edge_chunks.join(chunk_scores.hint("merge"), [*_WALK_KEYS, "piece"])
        contributions = joined.selectExpr(
            "trusted", "explode(targets)", f"{damping}D * score / degree", "0"
        )
        scores = sum_scores(initial_scores.union(contributions))
        if step % _STEPS_PER_STAGE == 0:
            scores = stage(scores)
    # Round away floating-point differences caused by non-deterministic summation order.
    return (
        scores.filter("score > 0")
        .groupBy("host")
        .agg(
            F.expr("round(sum(if(trusted, score, 0)), 12) AS trust"),
            F.expr("round(sum(if(trusted, 0, score)), 12) AS distrust"),
        )
    )
