"""Jobs that run the operators on a data folder. Each job reads the `documents` table unless stated otherwise."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.llm import corpus
from wayline.llm.decontamination import SearchConfig, score_contamination
from wayline.llm.fingerprints import (
    containment,
    corpus_containment,
    digest,
    fingerprint,
)
from wayline.llm.licenses import scan_licenses
from wayline.llm.lines import dedup_lines
from wayline.llm.manifest import Manifest, flatten_proof
from wayline.llm.mixing import MixPlan, cyclic_weights, mix_sources
from wayline.llm.passages import dedup_passages
from wayline.llm.quotes import build_chat_turns, thread_messages, build_transcripts
from wayline.llm.secret_scan import KINDS, PATTERN_KINDS, scan_secrets
from wayline.llm.simhash import find_near_duplicates
from wayline.llm.spelling import (
    MIN_LENGTH,
    respell,
    find_spelling_variants,
    extract_word_occurrences,
)
from wayline.llm.toxicity import THRESHOLD, ToxicityModel
from wayline.llm.url_filter import PropagationConfig, classify_urls

_HOLDOUT_PREDICATE = "crc32(string(doc_id)) % 3 <=> 1"

# Default URL rules as (host, path, verdict), used when a job is not given a rules table.
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)

# DuckDB query equivalent to `line_dedup`.
LINE_DEDUP_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines),
repeated AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20
    GROUP BY key HAVING count(DISTINCT doc_id) >= 3),
judged AS (SELECT *, coalesce(doc_id <> keeper, false) AS dropped FROM keyed LEFT JOIN repeated USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def known_share(
    spark: SparkSession, folder: str, *, known: str = "benchmark"
) -> DataFrame:
    """Compute each document's containment in the folder's `known` table using content-defined chunks."""
    return corpus_containment(
        corpus.read(spark, folder), corpus.read(spark, folder, known)
    )


def source_mix(spark: SparkSession, folder: str, *, seed: int = 0) -> DataFrame:
    """Return the number of words that the standard training mix uses from each document."""
    return build_standard_mix(corpus.read(spark, folder), seed).usage()


def line_dedup(
    spark: SparkSession, folder: str, *, min_chars: int = 20, min_docs: int = 3
) -> DataFrame:
    """Deduplicate lines and return each document's total and dropped line counts and the remaining text's SHA-256."""
    deduped = dedup_lines(
        corpus.read(spark, folder).select("doc_id", "text"),
        min_chars=min_chars,
        min_docs=min_docs,
    )
    return deduped.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


def toxicity_scores(
    spark: SparkSession, folder: str, *, threshold: float = THRESHOLD
) -> DataFrame:
    """Train on two thirds of `labels`, then return each document's toxicity score and offending sentences."""
    docs = corpus.read(spark, folder).select("doc_id", "text")
    scored = train_toxicity_model(docs, corpus.read(spark, folder, "labels")).score(
        docs, threshold=threshold
    )
    return scored.selectExpr(
        "doc_id", f"{_HOLDOUT_PREDICATE} AS held_out", "score", "predicted", "offending"
    )


def secret_spans(
    spark: SparkSession, folder: str, *, min_score: float = 0.5
) -> DataFrame:
    """Return each document's secret spans as kind:start:end, with counts and a digest of the fixed-pattern matches.

    A pattern's span covers the full match, so the span of an assignment starts at the variable name.
    """

    def to_sortable_span(secret: Column) -> Column:
        kind_rank = F.array_position(F.lit(list(KINDS)), secret["kind"])
        text = F.concat_ws(":", secret["kind"], secret["match_start"], secret["end"])
        return F.struct(
            secret["match_start"], kind_rank, secret["end"], text.alias("text")
        )

    def format_spans(secrets: Column | str) -> Column:
        return F.array_join(
            F.sort_array(F.transform(secrets, to_sortable_span))["text"], ","
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    return scan_secrets(
        corpus.read(spark, folder).select("doc_id", "text"), min_score=min_score
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def file_licenses(
    spark: SparkSession, folder: str, *, min_cosine: float = 0.5
) -> DataFrame:
    """Detect the declared or inherited licence of each row in `files`."""
    return scan_licenses(corpus.read(spark, folder, "files"), min_cosine=min_cosine)


def benchmark_contamination(
    spark: SparkSession, folder: str, *, min_score: float = SearchConfig.min_score
) -> DataFrame:
    """Flag documents that contain a verbatim or edited `benchmark` item, and locate the best match in each."""
    docs = corpus.read(spark, folder)
    items = corpus.read(spark, folder, "benchmark")
    return score_contamination(docs, items, SearchConfig(min_score=min_score))


def simhash_components(
    spark: SparkSession, folder: str, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Compute each document's SimHash and near-duplicate cluster."""
    return find_near_duplicates(
        corpus.read(spark, folder),
        shingle_words=shingle_words,
        max_distance=max_distance,
    )


def passage_dedup(
    spark: SparkSession, folder: str, *, min_sentences: int = 2, min_words: int = 20
) -> DataFrame:
    """Remove passages that occur earlier in the corpus, returning each document with its removed ranges."""
    docs = corpus.read(spark, folder).select("doc_id", "text")
    return dedup_passages(docs, min_sentences=min_sentences, min_words=min_words)


def mail_transcripts(
    spark: SparkSession, folder: str, *, max_turns: int | None = None
) -> DataFrame:
    """Thread `messages` into conversations by their quoted text, then strip the quotes. Return one row per turn, or
    transcripts of up to `max_turns` turns per row if it is set."""
    threaded = thread_messages(corpus.read(spark, folder, "messages"))
    return (
        build_transcripts(threaded, max_turns=max_turns)
        if max_turns
        else build_chat_turns(threaded)
    )


def url_verdicts(
    spark: SparkSession,
    folder: str,
    *,
    rules: str | None = None,
    min_distrust: float = PropagationConfig.min_distrust,
) -> DataFrame:
    """Classify each row of `pages` as allowed or blocked, using the `rules` table if given and `URL_RULES` if not."""
    default_rules_sql = f"SELECT * FROM VALUES {', '.join(map(repr, URL_RULES))} AS rules(host, path, verdict)"
    rules_df = (
        corpus.read(spark, folder, rules) if rules else spark.sql(default_rules_sql)
    )
    return classify_urls(
        corpus.read(spark, folder, "pages"),
        rules_df,
        PropagationConfig(min_distrust=min_distrust),
    )


def spelling_groups(
    spark: SparkSession, folder: str, *, min_length: int = MIN_LENGTH, ratio: float = 10
) -> DataFrame:
    """Return the long words that occur at least twice, mapping variants to a much more frequent canonical spelling."""
    words = extract_word_occurrences(corpus.read(spark, folder), min_length=min_length)
    return find_spelling_variants(words, min_length=min_length, ratio=ratio)


def respelled_documents(
    spark: SparkSession, folder: str, *, variants: str | None = None
) -> DataFrame:
    """Replace spelling variants in each document with their canonical spelling. Use the folder's reviewed `variants`
    table if given, otherwise all variants found by `spelling_groups`."""
    docs = corpus.read(spark, folder)
    if variants:
        return respell(docs, corpus.read(spark, folder, variants), min_length=1)
    return respell(docs, spelling_groups(spark, folder))


def dataset_manifest(
    spark: SparkSession, folder: str, *, output: str | None = None
) -> DataFrame:
    """Return each document's Merkle inclusion proof, saving the manifest to the new folder `output` if given."""
    manifest = Manifest.of(corpus.read(spark, folder))
    if output:
        manifest.save(output)
    return manifest.proofs()


def manifest_audit(
    spark: SparkSession,
    folder: str,
    *,
    manifest: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Verify each document against a saved manifest, read from `<folder>/manifest` by default. If the published `root`
    is given, reject a manifest whose root differs."""
    return build_audit_report(
        Manifest.load(spark, manifest or f"{folder}/manifest", root),
        corpus.read(spark, folder),
    )


def manifest_faults(
    spark: SparkSession,
    folder: str,
    *,
    manifest: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Return a saved manifest's altered records and the leaves whose proofs fail, without reading any documents."""
    return Manifest.load(spark, manifest or f"{folder}/manifest", root).faults()


def manifest_changes(
    spark: SparkSession,
    folder: str,
    *,
    manifest: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Return the documents that were added, removed or edited since a manifest was saved."""
    saved_manifest = Manifest.load(spark, manifest or f"{folder}/manifest", root)
    return saved_manifest.changes(
        Manifest.of(corpus.read(spark, folder), saved_manifest.layout)
    )


def build_edit_report(revisions: DataFrame) -> DataFrame:
    """Compare the fingerprints of original and edited texts.

    `revisions` has `doc_id`, `text`, its `edited` version and an unrelated `next_text`. The report has the fingerprint
    digests of both versions and the containment of `text` in `edited` and, as a baseline, in `next_text`.
    """
    fingerprints = revisions.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        *(
            fingerprint(col_name).alias(f"{col_name}_chunks")
            for col_name in ("text", "edited", "next_text")
        ),
    )
    return fingerprints.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        digest("text_chunks").alias("fingerprint"),
        digest("edited_chunks").alias("edited_fingerprint"),
        containment("text_chunks", "edited_chunks").alias("near_edited"),
        containment("text_chunks", "next_text_chunks").alias("near_next"),
    )


def build_audit_report(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Audit the documents against the manifest, replacing each proof with the SHA-256 of its sibling hashes."""
    audited = manifest.audit(docs).withColumn(
        "proof", F.sha2(F.array_join(flatten_proof("proof"), ""), 256)
    )
    return audited.withColumnRenamed("proof", "proof_sha256")


def build_standard_mix(docs: DataFrame, seed: int = 0) -> MixPlan:
    """Plan a mix of 1.5 times the corpus size, capped at two epochs, with source weights cycling through 3, 1 and 2."""
    return mix_sources(
        docs, cyclic_weights(docs, (3, 1, 2)), ratio=1.5, max_epochs=2, seed=seed
    )


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a toxicity model, excluding the holdout labels reserved for evaluation."""
    return ToxicityModel.fit(docs, labels.filter(f"NOT {_HOLDOUT_PREDICATE}"))
