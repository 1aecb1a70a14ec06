"""Spelling normalisation: map rare words to much more frequent words at edit distance 1."""

import re
import string
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.llm import corpus
from wayline.llm.batches import make_row_udf
from wayline.llm.pivots import MIN_WORD_LENGTH, find_single_edit_pairs
from wayline.operators.skew import lookup_join, salted_join
from wayline.sources.scratch import stage

# ASCII letters and the upper quarter of Latin-1.
LETTER = r"[A-Za-z\u00C0-\u00FF]"
MIN_LENGTH = 7

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_UPPER = str.maketrans(string.ascii_lowercase, string.ascii_uppercase)


def extract_word_occurrences(
    docs: DataFrame, *, letter: str = LETTER, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Return `doc_id` and `word` for every maximal run of at least `min_length` letters, with A-Z lowercased.

    Null and empty texts yield no words. Texts are never truncated, duplicate rows are counted separately, and extra
    columns are ignored.
    """
    words = F.regexp_extract_all(
        corpus.sanitize_text("text"), F.lit(f"{letter}{{{min_length},}}+"), 0
    )
    return docs.select("doc_id", F.explode(words).alias("word")).withColumn(
        "word", corpus.ascii_lower("word")
    )


def find_spelling_variants(
    occurrences: DataFrame,
    *,
    min_length: int = MIN_LENGTH,
    min_count: int = 2,
    ratio: float = 10,
) -> DataFrame:
    """Return one row per distinct `word` with at least `min_length` code points and `min_count` occurrences.

    `n` is the word's count, and `n_near` is the number of qualifying words at Levenshtein distance 1 in code points.
    `form` is the most frequent of these neighbours, with ties broken by code point order, provided its count `form_n`
    is at least `ratio` times `n`; otherwise both are null. `root` is the end of the chain of `form` links, or the word
    itself if it has no form.

    Null words are skipped, words are never truncated, extra columns are ignored, and empty input returns no rows.
    """
    if min_length < MIN_WORD_LENGTH or ratio <= 1:
        raise ValueError(
            f"Two pivots need {MIN_WORD_LENGTH} letters, and a form must be more frequent than its variants"
        )
    word_counts = occurrences.groupBy(F.expr("make_valid_utf8(word) AS word")).agg(
        F.expr("count(*) AS n")
    )
    words = stage(
        word_counts.filter(f"n >= {min_count} AND length(word) >= {min_length}")
    )

    # Also pair each word with null, so words without neighbours are retained without an extra join.
    pairs = find_single_edit_pairs(words).selectExpr(
        "stack(2, word, n, other, other_n, other, other_n, word, n)"
    )
    pairs = words.selectExpr(
        "word", "n", "string(NULL) AS other", "bigint(NULL) AS other_n"
    ).union(pairs)
    best_form_sql = f"min(if(other_n >= {ratio} * n, struct(-other_n, other AS form, other_n AS form_n), NULL)) AS best"
    word_stats = pairs.groupBy("word", "n").agg(
        F.expr("count(other) AS n_near"), F.expr(best_form_sql)
    )
    word_forms = stage(
        word_stats.select("word", "best.form", "n", "n_near", "best.form_n")
    )

    with_roots = salted_join(
        word_forms.filter("form IS NOT NULL"),
        _resolve_form_roots(word_forms),
        ["form"],
        "left",
    )
    return with_roots.unionByName(
        word_forms.filter("form IS NULL"), allowMissingColumns=True
    ).selectExpr(
        "word", "form", "coalesce(root, form, word) AS root", "n", "n_near", "form_n"
    )


def respell(
    docs: DataFrame,
    variants: DataFrame,
    *,
    letter: str = LETTER,
    min_length: int = MIN_LENGTH,
) -> DataFrame:
    """Replace each variant `word` in `docs` with its `root`, and add the replacement count as `n_respelled`.

    Rare words may be spelled correctly, so consider reviewing and filtering `variants` first. If a word has several
    roots, the first in code point order is used. All-caps and initial capitals are preserved for A-Z only.
    Null and empty texts are unchanged, texts are never truncated, and duplicate rows get identical results.
    Extra columns are kept, but an existing `n_respelled` is overwritten. An empty corpus returns no rows.
    """
    roots = (
        variants.filter("root != word").groupBy("word").agg(F.min("root").alias("root"))
    )
    pattern = f"{letter}{{{min_length},}}+"
    words = F.transform(
        F.array_distinct(F.regexp_extract_all("text", F.lit(pattern), 0)),
        corpus.ascii_lower,
    )
    matches = lookup_join(
        corpus.select_texts(docs).select("doc", F.explode(words).alias("word")),
        roots,
        ["word"],
    )
    rows = corpus.join_findings(
        docs,
        stage(
            matches.groupBy("doc").agg(
                F.expr("collect_set(array(word, root)) AS swaps")
            )
        ),
    )
    replace_udf = make_row_udf(
        partial(_replace_words, pattern),
        pa.struct({"text": pa.string(), "n": pa.int64()}),
    )
    rows = rows.withColumn(
        "swapped", replace_udf(F.expr("if(swaps IS NULL, '', text)"), "swaps")
    )
    return corpus.unpack_rows(
        rows, text="if(swaps IS NULL, row.text, swapped.text)", n_respelled="swapped.n"
    )


def _replace_words(
    pattern: str, text: str, swaps: list[list[str]] | None
) -> tuple[str, int]:
    roots, chunks, last_end = dict(swaps or []), [], 0
    for match in re.finditer(pattern, text):
        original = match[0]
        word = match[0].translate(_LOWER)
        if (root := roots.get(word)) is not None:
            n_capitals = (
                len(root)
                if word != original == original.translate(_UPPER)
                else int(word[0] != original[0])
            )
            chunks.append(
                text[last_end : match.start()]
                + root[:n_capitals].translate(_UPPER)
                + root[n_capitals:]
            )
            last_end = match.end()
    return "".join(chunks) + text[last_end:], len(chunks)


def _resolve_form_roots(word_forms: DataFrame) -> DataFrame:
    """Find the `root` of each `form` that is itself a variant. Pointer jumping doubles the hop count per iteration."""
    variants = word_forms.filter("form IS NOT NULL")
    forms = variants.select("form").distinct().hint("merge")
    roots = stage(
        variants.selectExpr("word AS form", "form AS root").join(forms, "form", "semi")
    )
    while True:
        next_hops = stage(
            salted_join(roots, roots.toDF("root", "beyond"), ["root"], "left")
        )
        if next_hops.filter("beyond IS NOT NULL").isEmpty():
            return roots
        roots = next_hops.selectExpr("form", "coalesce(beyond, root) AS root")
