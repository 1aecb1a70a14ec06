"""Allow or block web pages using URL rules, falling back to host reputation in the link graph.

A rule has a `host`, a `path` and a `verdict` ('allow' or 'block'). It matches URLs on that host or its subdomains by
path prefix. Rules also determine the seed hosts: a host is trusted if most of its distinct paths are allowed, and
blocked if most are blocked. A host that appears only as a link target, as blocklisted hosts often do, is classified
by its root path.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.llm import corpus
from wayline.llm.link_graph import (
    build_domain_links,
    compute_host_scores,
    extract_host_links,
    url_host,
    url_path,
)
from wayline.operators.frames import collect_aggregates, min_row_per_key
from wayline.operators.skew import lookup_join
from wayline.session import run_concurrently
from wayline.sources.scratch import stage

ALLOW, BLOCK = "allow", "block"

# A section is a host plus a path truncated to the longest rule prefix length. All its URLs get the same verdict.
_SECTION_KEYS = ["host", "stem"]


@dataclass(frozen=True)
class PropagationConfig:
    """Settings for `compute_host_scores`, and whether to include links from `build_domain_links`.

    A host is blocked if its distrust is at least `min_distrust` and exceeds its trust. With the default damping, a
    blocked seed has a distrust of at least 0.15, and the hosts that link to it share 0.1275.
    """

    damping: float = 0.85
    steps: int = 20
    min_distrust: float = 0.05
    tie_domains: bool = True


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Classify each row of `pages` (`page_id`, `url`, `html`), returning `page_id`, `host`, `path`, the matched `rule`
    (its host and path concatenated, or null), the `verdict`, and the host's `trust` and `distrust`.

    The longest matching rule wins; ties go to block rules, then to code point order. Rules containing a null are
    skipped, and an unknown verdict raises an error. A URL that is null or lacks `://` gets an empty host and path and
    is excluded from the graph. Null and empty pages have no links, and pages are never truncated. Duplicate rows get
    identical results and count once, extra columns are ignored, and empty input returns no rows.
    """
    return _with_verdicts(
        pages.select("page_id", "url"), pages, rules, propagation
    ).drop("url")


def filter_allowed_pages(
    pages: DataFrame,
    rules: DataFrame,
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Return the rows of `pages` that `classify_urls` allows, unchanged."""
    classified = _with_verdicts(
        pages.selectExpr("struct(*) AS row", "url"), pages, rules, propagation
    )
    return corpus.unpack_rows(classified.filter(F.col("verdict") == ALLOW))


def _with_verdicts(
    df: DataFrame, pages: DataFrame, rules: DataFrame, propagation: PropagationConfig
) -> DataFrame:
    rules, max_labels, max_prefix_len = _validate_rules(rules)
    url_columns = {
        "host": url_host("url"),
        "path": url_path("url"),
        "stem": F.substring(url_path("url"), 1, max_prefix_len),
    }
    paths = pages.select("url").withColumns(url_columns).drop("url").distinct()
    crawled, links = run_concurrently(
        pages.sparkSession,
        lambda: stage(paths.groupBy(*_SECTION_KEYS).count()),
        lambda: stage(extract_host_links(pages)),
    )
    hosts = crawled.select("host").distinct()
    uncrawled_hosts = (
        links.selectExpr("target AS host")
        .distinct()
        .join(hosts.hint("merge"), "host", "anti")
    )
    sections = stage(
        crawled.union(
            uncrawled_hosts.selectExpr("host", f"left('/', {max_prefix_len})", "1L")
        )
    )
    section_rules = stage(
        lookup_join(
            sections, _match_rules(sections, rules, max_labels), _SECTION_KEYS, "left"
        )
    )

    if propagation.tie_domains:
        links = links.union(
            stage(build_domain_links(sections.select("host").distinct()))
        )
    scores = compute_host_scores(
        links,
        _select_seed_hosts(section_rules),
        damping=propagation.damping,
        steps=propagation.steps,
    )
    is_distrusted = f"distrust >= {propagation.min_distrust}D AND distrust > trust"
    scored = lookup_join(section_rules, scores, ["host"], "left").fillna(
        0, ["trust", "distrust"]
    )
    verdicts = scored.withColumn(
        "verdict",
        F.expr(f"coalesce(verdict, if({is_distrusted}, '{BLOCK}', '{ALLOW}'))"),
    )
    classified = lookup_join(
        df.withColumns(url_columns), verdicts, _SECTION_KEYS, "left"
    )
    return classified.select(
        *df.columns, "host", "path", "rule", "verdict", "trust", "distrust"
    )


def _validate_rules(rules: DataFrame) -> tuple[DataFrame, int, int]:
    """Return validated, distinct rules (`domain`, `prefix`, `verdict`), max domain label count and max prefix length."""
    normalised = rules.select(
        corpus.ascii_lower("host").alias("domain"),
        F.col("path").alias("prefix"),
        "verdict",
    )
    distinct_rules = stage(normalised.dropna().distinct())
    stats = collect_aggregates(
        distinct_rules,
        n_labels=r"coalesce(max(regexp_count(domain, r'\.')), 0) + 1",
        n_chars="coalesce(max(length(prefix)), 0)",
        unknown=f"min(verdict) FILTER (WHERE verdict NOT IN ('{ALLOW}', '{BLOCK}'))",
    )
    if stats["unknown"] is not None:
        raise ValueError(f"A rule must {ALLOW} or {BLOCK}, not {stats['unknown']!r}")
    return distinct_rules, stats["n_labels"], stats["n_chars"]


def _match_rules(sections: DataFrame, rules: DataFrame, max_labels: int) -> DataFrame:
    """Return the best matching `rule` and its `verdict` for each section that has a match.

    Each section generates one path prefix per distinct prefix length in a domain's rules. An equi-join on these
    prefixes produces only matching rules, however many rules the domain has.
    """
    domains_sql = f"array_distinct(transform(sequence(1, {max_labels}), k -> substring_index(host, '.', -k)))"
    prefix_lengths = rules.groupBy("domain").agg(
        F.expr("collect_set(length(prefix)) AS lengths")
    )
    candidates = lookup_join(
        sections.selectExpr(*_SECTION_KEYS, f"explode({domains_sql}) AS domain"),
        prefix_lengths,
        ["domain"],
    )
    prefixes_sql = (
        "explode(array_distinct(transform(lengths, n -> left(stem, n)))) AS prefix"
    )
    matches = lookup_join(
        candidates.selectExpr(*_SECTION_KEYS, "domain", prefixes_sql),
        rules,
        ["domain", "prefix"],
    )
    matched_rules = matches.selectExpr(
        *_SECTION_KEYS, "concat(domain, prefix) AS rule", "verdict"
    )
    return min_row_per_key(
        matched_rules, _SECTION_KEYS, ["-length(rule)", f"verdict != '{BLOCK}'", "rule"]
    )


def _select_seed_hosts(section_rules: DataFrame) -> DataFrame:
    def has_majority_sql(verdict: str) -> str:
        return f"2 * sum(if(verdict = '{verdict}', count, 0)) > sum(count)"

    seed_flags = (
        F.expr(f"{has_majority_sql(ALLOW)} AS trusted"),
        F.expr(f"{has_majority_sql(BLOCK)} AS blocked"),
    )
    return (
        section_rules.filter("host != ''")
        .groupBy("host")
        .agg(*seed_flags)
        .filter("trusted OR blocked")
        .drop("blocked")
    )
