"""Detect each file's licence from its own notice, falling back to the nearest licence file up the directory tree.

Notices are matched to templates by cosine similarity of sparse TF-IDF vectors over unigrams and bigrams. Each distinct
notice is scored once, and each directory is resolved once for all its files. The notice and directory tables grow with
the corpus, so they always use shuffle joins. Only built-in Spark SQL functions are used.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.llm.license_templates import PROPRIETARY, default_templates
from wayline.operators.frames import let
from wayline.operators.skew import lookup_join, salted_join
from wayline.sources.scratch import stage

UNRECOGNISED = "NOASSERTION"

_LICENSE_FILE = r"(?i)(?:^|/)(?:(?:un)?licen[sc]e|copying|copyright)(?:-[^/.]*(?:\.\d+)*)?(?:\.(?:txt|md|rst|lesser|lib))?$"
_SPDX_TAG = r"SPDX-License-Identifier:[ \t]*+([\w.+()-]*[\w+)](?: (?:AND|OR|WITH) [\w.+()-]*[\w+)])*+)"
_GRANT = r"(?i)\b(?:licen[sc]ed|released)\s+under\b"
_DENIAL = r"(?i)(?:\bnot|n.t|\bno\s+longer|\bnever)\s+(?:licen[sc]ed|released|available|distributed)\s+under\b"
# Templates up to this length contain little more than the licence name.
_NAME_CHARS = 120
_LEGAL_WORD = r"(?i)licen[sc]|copyright|rights reserved|permission|redistribut|public domain|released under"
# A line continues a block if it is indented or a comment, or if the previous line ended mid-sentence.
_BLOCK_BREAK = r"\n(?<![\p{L},]\r?\n)(?![ \t#;%*]|//|--)"
_SENTENCE_BREAK = r"\n|(?<=[.!?]) (?=\p{Lu})"

# Match priorities (the `standing` field), highest priority first.
_TAG, _TITLE, _KNOWN_GRANT, _UNKNOWN_GRANT, _RESERVED, _UNREAD = range(6)


def scan_licenses(
    files: DataFrame,
    templates: DataFrame | None = None,
    *,
    min_cosine: float = 0.5,
    min_margin: float = 0.005,
) -> DataFrame:
    """Detect the licence of each row of `files` (`doc_id`, `repo`, `path`, `text`).

    Returns `doc_id`, `repo`, `path`, `license`, `origin`, `cosine` and `license_path`, the path of the file that
    declares the licence. `templates` has the columns `license` and `text`.

    An SPDX tag is used verbatim. Any other notice gets the licence of the most similar template, provided it reaches
    `min_cosine` and leads every other licence by `min_margin`. The notice must contain the template's version numbers
    and, for a one-line template, its capitalised words.

    `origin` is 'header' for a notice anywhere in the file, 'license_file' for a file named like LICENSE or COPYING,
    'inherited', or 'none' with nulls in the other result columns. A file that grants unknown terms or denies a licence
    is NOASSERTION. So is a licence file that matches no template, and files below it inherit that, since it overrides
    the parent directories' terms. When a file has several notices, or a directory several licence files, the priority
    is: SPDX tag, licence file title, grant, "all rights reserved". Ties go to the longer match, then to the identifier
    that sorts first.

    Null and empty texts have no notice, and long texts are not truncated. A null `repo` is treated as a regular value;
    a null `path` inherits nothing. Duplicate rows are preserved, extra columns are ignored, and empty input returns no
    rows.
    """
    file_notices = stage(_extract_notices(files))
    notices = file_notices.selectExpr("file", "inline(notices)").withColumn(
        "notice", F.xxhash64("text", "is_title")
    )
    templates = (
        default_templates(files.sparkSession) if templates is None else templates
    )
    matches = _match_notices(
        stage(notices.drop("file").distinct()), templates, min_cosine, min_margin
    )
    by_file = salted_join(
        notices.select("file", "notice").distinct(), matches, ["notice"]
    ).groupBy("file")
    file_matches = salted_join(
        file_notices.drop("notices"),
        by_file.agg(F.min("match").alias("own")),
        ["file"],
        "left",
    )
    file_matches = stage(
        file_matches.withColumn(
            "own",
            F.expr(
                f"coalesce(own, IF(is_license, {_unrecognised_match_sql(_UNREAD)}, NULL))"
            ),
        )
    )
    return salted_join(
        file_matches, _find_nearest_licenses(file_matches), ["folder"], "left"
    ).selectExpr(
        "doc_id",
        "repo",
        "path",
        "coalesce(own, above.own).license AS license",
        """CASE WHEN is_license THEN 'license_file' WHEN own IS NOT NULL THEN 'header'
            WHEN above IS NOT NULL THEN 'inherited' ELSE 'none' END AS origin""",
        "coalesce(own, above.own).cosine AS cosine",
        "IF(own IS NULL, above.path, path) AS license_path",
    )


def _extract_notices(files: DataFrame) -> DataFrame:
    """Extract each file's `folder` and candidate `notices`: blocks and sentences containing a legal keyword. For a
    licence file, the full text and the title (its first one or two lines) are also candidates.
    """
    df = files.selectExpr("doc_id", "repo", "path", "coalesce(text, '') AS text")
    has_legal_word = f"part -> part RLIKE r'{_LEGAL_WORD}'"
    titles = ", ".join(
        rf"regexp_extract(text, r'\A(?:\s*+[^\n]*+){{{n_lines}}}', 0)"
        for n_lines in (1, 2)
    )
    df = let(
        df,
        is_license=f"coalesce(path RLIKE r'{_LICENSE_FILE}', false) AND NOT startswith(text, '#!')",
        blocks=f"filter(split(text, r'{_BLOCK_BREAK}'), {has_legal_word})",
        sentences=f"filter(flatten(transform(blocks, block -> split(block, r'{_SENTENCE_BREAK}'))), {has_legal_word})",
        bodies="array_distinct(concat(blocks, sentences, IF(is_license, array(text), array())))",
        notices=f"""concat(
            transform(bodies, text -> struct(text, false AS is_title)),
            transform(IF(is_license, array({titles}), array()), text -> struct(text, true AS is_title)))""",
    )
    path_segments = "filter(split(regexp_extract(path, '(?s)^(.*)/'), '/'), step -> step NOT IN ('', '.'))"
    folder = f"struct(repo, {path_segments} AS steps) AS folder"
    return df.selectExpr(
        "doc_id",
        "repo",
        "path",
        "is_license",
        folder,
        "notices",
        "xxhash64(notices) AS file",
    )


def _unrecognised_match_sql(priority: int) -> str:
    return f"struct({priority} AS standing, 0D AS brevity, '{UNRECOGNISED}' AS license, double(NULL) AS cosine)"


def _match_notices(
    notices: DataFrame, templates: DataFrame, min_cosine: float, min_margin: float
) -> DataFrame:
    """Return a `match` struct for each `notice` that declares licence terms. The best match sorts first."""
    candidates = _compute_cosine_similarities(notices, templates).filter(
        F.col("cosine") >= min_cosine - min_margin
    )
    by_license = candidates.groupBy("notice", "license").agg(
        F.expr("min(struct(-cosine, license, brevity, cosine)) AS fit")
    )
    ranked = by_license.groupBy("notice").agg(
        F.expr("sort_array(collect_list(fit)) AS fits")
    )
    scored = notices.join(ranked.hint("merge"), "notice", "left").selectExpr(
        "*",
        f"regexp_extract(text, r'{_SPDX_TAG}') AS tag",
        "get(fits, 0) AS best",
        "get(fits, 1) AS second",
    )
    priority = f"IF(best.license = '{PROPRIETARY}', {_RESERVED}, IF(is_title, {_TITLE}, {_KNOWN_GRANT}))"
    match = f"""CASE
        WHEN tag != '' THEN struct({_TAG} AS standing, 0D AS brevity, tag AS license, 1D AS cosine)
        WHEN text RLIKE r'{_DENIAL}' THEN {_unrecognised_match_sql(_UNKNOWN_GRANT)}
        WHEN best.cosine >= greatest({min_cosine}D, second.cosine + {min_margin}D)
            THEN struct({priority} AS standing, best.brevity, best.license, best.cosine)
        WHEN text RLIKE r'{_GRANT}' THEN {_unrecognised_match_sql(_UNKNOWN_GRANT)} END"""
    return scored.selectExpr("notice", f"{match} AS match").filter("match IS NOT NULL")


def _compute_cosine_similarities(notices: DataFrame, templates: DataFrame) -> DataFrame:
    """Compute the `cosine` similarity of each `notice` to each `license` template whose required terms it contains.
    `brevity` decreases as their overlap grows."""
    templates = templates.select("license", "text").dropna().distinct()
    keyed_templates = templates.selectExpr(
        "struct(license, xxhash64(text)) AS template", "text"
    )
    required_pattern = (
        rf"if(length(text) <= {_NAME_CHARS}, r'\b\p{{Lu}}\w*|[\d.]+', r'[\d.]+')"
    )
    keywords = keyed_templates.withColumn(
        "text", F.expr(f"explode(regexp_extract_all(text, {required_pattern}, 0))")
    )
    required_terms = _compute_term_frequencies(keywords, "template").selectExpr(
        "template", "term", "true AS required"
    )
    max_idf = 1 + math.log(templates.count() + 1)
    postings = stage(
        _compute_term_frequencies(keyed_templates, "template")
        .join(required_terms, ["template", "term"], "left")
        .selectExpr(
            "*", f"{max_idf}D - ln(count(*) OVER (PARTITION BY term) + 1) AS idf"
        )
        .selectExpr(
            "* EXCEPT (tf)",
            "tf * idf AS theirs",
            "sqrt(sum(pow(tf * idf, 2)) OVER (PARTITION BY template)) AS template_length",
            "count(required) OVER (PARTITION BY template) AS n_required",
        )
    )
    # Out-of-vocabulary terms get the maximum IDF, since they may be the name of another licence.
    terms = lookup_join(
        _compute_term_frequencies(notices, "notice"),
        postings.select("term", "idf").distinct(),
        ["term"],
        "left",
    )
    weighted = terms.selectExpr(
        "notice", "term", "idf", f"tf * coalesce(idf, {max_idf}D) AS ours"
    )
    normalised = weighted.selectExpr(
        "*", "ours / sqrt(sum(ours * ours) OVER (PARTITION BY notice)) AS share"
    )
    shared_terms = lookup_join(
        normalised.filter("idf IS NOT NULL"), postings.drop("idf"), ["term"]
    )
    similarities = shared_terms.groupBy("notice", "template").agg(
        F.expr("round(sum(share * theirs / template_length), 9) AS cosine"),
        F.expr("-round(sum(share * theirs), 6) AS brevity"),
        F.expr("count(required) = max(n_required) AS complete"),
    )
    return similarities.filter("complete").select(
        "notice", "template.license", "cosine", "brevity"
    )


def _compute_term_frequencies(texts: DataFrame, key: str) -> DataFrame:
    """Compute the hash (`term`) and sublinear term frequency (`tf`) of each text's unigrams and bigrams. "2.1" is a
    single token, and "2.0" is normalised to "2"."""
    normalised = (
        "regexp_replace(lower(text), 'licen[sc]e[ds]?|released(?= under)', 'license')"
    )
    normalised = rf"regexp_replace({normalised}, r'(?<=\d)\.0(?!\d)', '')"
    tokenised = let(
        texts, words=rf"regexp_extract_all({normalised}, r'\d+(?:\.\d+)?|\p{{L}}+', 0)"
    )
    words = tokenised.selectExpr(
        key,
        "inline(transform(words, (word, at) -> struct(word, get(words, at + 1) AS next)))",
    )
    terms = "IF(next IS NULL, array(xxhash64(word)), array(xxhash64(word), xxhash64(word, next)))"
    return (
        words.selectExpr(key, f"explode({terms}) AS term")
        .groupBy(key, "term")
        .agg(F.expr("1 + ln(count(*)) AS tf"))
    )


def _find_nearest_licenses(file_matches: DataFrame) -> DataFrame:
    """Find the nearest licence file in each `folder` or its ancestors. `above` holds its `own` match and `path`."""
    by_folder = file_matches.filter("is_license").groupBy(
        F.col("folder").alias("ancestor")
    )
    folder_licenses = by_folder.agg(F.expr("min(struct(own, path)) AS above"))
    folders = file_matches.filter("path IS NOT NULL").select("folder").distinct()
    levels = folders.selectExpr(
        "folder", "explode(sequence(0, size(folder.steps))) AS depth"
    )
    ancestors = levels.selectExpr(
        "*", "struct(folder.repo, slice(folder.steps, 1, depth) AS steps) AS ancestor"
    )
    ancestor_licenses = salted_join(ancestors, folder_licenses, ["ancestor"])
    return ancestor_licenses.groupBy("folder").agg(
        F.max_by("above", "depth").alias("above")
    )
