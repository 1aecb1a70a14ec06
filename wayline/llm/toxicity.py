"""Toxicity classification with multiple-instance learning: a document is toxic if any of its sentences is.

A logistic model scores each sentence from its cues (word and stem features). Sentence scores are combined with a leaky
noisy-or, 1 - (1 - leak) * prod(1 - score), and only this document score is compared with the label. The fitted model
can therefore identify toxic sentences without sentence-level labels. A sentence with no cues scores exactly 0,
so neutral sentences never raise the document score. Scores depend only on the text.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.functions import ragged
from wayline.llm import corpus
from wayline.llm.batches import make_batch_udf, struct_list_type
from wayline.llm.words import Sentences, Words
from wayline.operators.frames import collect_aggregates
from wayline.sources.scratch import stage

THRESHOLD = 0.7

_STEM_LETTERS = 4
# Chi-squared critical value for one degree of freedom at p = 0.01.
_CHI2 = 6.635
_BIAS = -4.0
_L2_PENALTY = 0.02
_STEPS = 300
_MIN_LEAK = 1e-4

_SCORE_RESULT_TYPE = pa.struct(
    {
        "score": pa.float64(),
        "offending": struct_list_type(
            start=pa.int32(), end=pa.int32(), score=pa.float64()
        ),
    }
)


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Sorted cue hashes, their positive weights, and the leak (the probability that a text with no cues is toxic)."""

    cues: np.ndarray
    weights: np.ndarray
    leak: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        max_docs: int = 20_000,
        max_chars: int = 100_000_000,
    ) -> "ToxicityModel":
        """Train on the documents listed in `labels` (`doc_id`, `toxic` as 0 or 1).

        Documents are sampled by id hash, up to `max_docs` documents and `max_chars` total characters. Feature selection
        runs in Spark, and only occurrences of cues associated with the label are collected to the driver.

        Labels with a null id or value are ignored. Duplicate texts count once and are toxic if any copy is labelled
        toxic. If there are no toxic examples, every text scores close to 0.
        """
        examples = _sample_training_examples(docs, labels, max_docs, max_chars)
        cues, precision = _select_candidate_cues(examples)

        def extract_occurrences(texts: list[str]) -> pa.Array:
            sentences, sentence_idx, cue_idx = _find_cues(cues, texts)
            text_offsets = np.searchsorted(
                sentences.owner[sentence_idx], np.arange(len(texts) + 1)
            )
            return ragged.pack_structs(
                text_offsets, start=sentences.start[sentence_idx], cue=cue_idx
            )

        occurrences = make_batch_udf(
            extract_occurrences, struct_list_type(start=pa.int32(), cue=pa.int32())
        )("text").alias("found")
        bags = (
            examples.select(F.xxhash64("text").alias("key"), "toxic", occurrences)
            .toArrow()
            .sort_by("key")
        )
        weights, leak = _fit(
            bags["found"].combine_chunks(), bags["toxic"].to_numpy(), precision
        )
        return cls(cues[weights > 0], weights[weights > 0], leak)

    def score(
        self,
        docs: DataFrame,
        *,
        threshold: float = THRESHOLD,
        sentence_threshold: float = 0.3,
    ) -> DataFrame:
        """Add `score`, `predicted` (1 if the score is at least `threshold`) and `offending` to every row of `docs`.

        `offending` lists the `start`, `end` and `score` of sentences scoring at least `sentence_threshold`. Offsets are
        in code points, end-exclusive. Existing columns with the output names are overwritten. Null and empty texts get
        the leak probability, texts are never truncated, duplicate rows get identical scores, and an empty corpus
        returns no rows. No shuffle is required.
        """
        cues = self.cues
        weights = self.weights
        leak = self.leak

        def score_batch(texts: list[str]) -> pa.Array:
            (_, text_idx, start, end), sentence_idx, cue_idx = _find_cues(cues, texts)
            hazard = _hazard(np.bincount(sentence_idx, weights[cue_idx], len(text_idx)))
            doc_scores = 1 - (1 - leak) * np.exp(
                -np.bincount(text_idx, hazard, len(texts))
            )
            sentence_scores = -np.expm1(-hazard)
            is_toxic = sentence_scores >= sentence_threshold
            text_offsets = np.searchsorted(
                text_idx[is_toxic], np.arange(len(texts) + 1)
            )
            offending = ragged.pack_structs(
                text_offsets,
                start=start[is_toxic],
                end=end[is_toxic],
                score=sentence_scores[is_toxic],
            )
            return pa.StructArray.from_arrays(
                [doc_scores, offending], ["score", "offending"]
            )

        rows = corpus.join_findings(docs).withColumn(
            "scored", make_batch_udf(score_batch, _SCORE_RESULT_TYPE)("text")
        )
        predicted = (F.col("scored.score") >= threshold).cast("int")
        return corpus.unpack_rows(
            rows,
            score="scored.score",
            predicted=predicted,
            offending="scored.offending",
        )

    def drop_toxic(self, docs: DataFrame, *, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows of `docs` that score below the threshold, unchanged."""
        scored = self.score(
            docs.selectExpr("doc_id", "text", "struct(*) AS row"), threshold=threshold
        )
        return corpus.unpack_rows(scored.filter("predicted = 0"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new Parquet directory."""
        row = (self.cues.tolist(), self.weights.tolist(), self.leak)
        spark.createDataFrame(
            [row], "cues array<long>, weights array<double>, leak double"
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        cues, weights, leak = spark.read.parquet(path).first()
        return cls(np.array(cues, np.int64), np.array(weights, np.float64), leak)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_docs: int, max_chars: int
) -> DataFrame:
    """Return a training sample of distinct `text` values with their `toxic` labels."""
    doc_labels = (
        labels.select("doc_id", F.col("toxic").cast("boolean"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic"))
    )
    sampled_labels = (
        doc_labels.toDF("doc_id", "toxic")
        .withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_docs)
    )
    labelled = docs.select("doc_id", corpus.sanitize_text("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    sample = stage(
        labelled.groupBy("text").agg(
            F.max("toxic").alias("toxic"), F.min("draw").alias("draw")
        )
    )
    sizes = (
        sample.groupBy("draw")
        .agg(F.sum(F.length("text")).alias("n_chars"))
        .toArrow()
        .sort_by("draw")
    )
    excluded_hashes = sizes["draw"].to_numpy()[
        np.cumsum(sizes["n_chars"].to_numpy()) > max_chars
    ]
    return (
        sample.filter(F.col("draw") < int(excluded_hashes[0]))
        if len(excluded_hashes)
        else sample
    )


def _select_candidate_cues(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Select cues that are at least twice as common in toxic examples as in clean ones and pass a chi-squared test.
    Return their hashes and smoothed precision, a conservative estimate of P(toxic | cue).
    """

    def extract_distinct_cues(texts: list[str]) -> list[np.ndarray]:
        words = Words(texts)
        hashes = np.column_stack([words.hashes, words.stems(_STEM_LETTERS)])
        return [
            np.unique(text_hashes)
            for text_hashes in np.split(hashes, words.bounds[1:-1])
        ]

    totals = collect_aggregates(
        examples, toxic="count_if(toxic)", clean="count_if(NOT toxic)"
    )
    doc_cues = examples.select(
        "toxic",
        F.explode(
            make_batch_udf(extract_distinct_cues, pa.list_(pa.int64()))("text")
        ).alias("cue"),
    )
    counts = doc_cues.groupBy("cue").agg(
        F.expr("count_if(toxic) AS toxic"), F.expr("count_if(NOT toxic) AS clean")
    )
    candidates = counts.filter(
        f"toxic > 1 AND toxic * {totals['clean']} >= 2 * clean * {totals['toxic']}"
    )
    n_examples = totals["toxic"] + totals["clean"]
    denominator = f"(toxic + clean) * ({n_examples} - toxic - clean) * {totals['toxic'] * totals['clean']}D"
    is_significant = f"{n_examples} * pow(toxic * {totals['clean']} - clean * {totals['toxic']}, 2) >= {_CHI2} * {denominator}"
    selected = candidates.filter(is_significant).toArrow().sort_by("cue")
    n_toxic = selected["toxic"].to_numpy()
    n_clean = selected["clean"].to_numpy()
    return selected["cue"].to_numpy(), n_toxic / (n_toxic + n_clean + 5)


def _find_cues(
    cues: np.ndarray, texts: list[str]
) -> tuple[Sentences, np.ndarray, np.ndarray]:
    """Return the sentences of `texts`, plus the sentence index and cue index of each cue occurrence."""
    words = Words(texts)
    sentences = words.sentences()
    hashes = np.column_stack([words.hashes, words.stems(_STEM_LETTERS)]).ravel()
    # Prefilter on the low 16 bits to rule out most words before the binary search.
    candidates = np.flatnonzero(
        np.isin(hashes.astype(np.uint16), cues.astype(np.uint16), kind="table")
    )
    cue_idx = np.minimum(np.searchsorted(cues, hashes[candidates]), len(cues) - 1)
    is_match = cues[cue_idx] == hashes[candidates]
    return (
        sentences,
        np.searchsorted(sentences.bounds, candidates[is_match] // 2, side="right") - 1,
        cue_idx[is_match],
    )


def _hazard(evidence: np.ndarray) -> np.ndarray:
    """Return -log(1 - score) per sentence, which is additive under noisy-or. Zero evidence gives 0."""
    return np.logaddexp(0, evidence + _BIAS) - np.logaddexp(0, _BIAS)


def _loss_gradient(
    bags: pa.Array, labels: np.ndarray
) -> Callable[[np.ndarray, float], np.ndarray]:
    """Build the gradient of the L2-regularised negative log-likelihood with respect to the weights and leak hazard."""
    start, cue_idx = ragged.fields(bags, "start", "cue")
    sentence_keys, sentence_idx = np.unique(
        ragged.parent_indices(ragged.list_offsets(bags)) << 32 | start,
        return_inverse=True,
    )
    bag_idx = sentence_keys >> 32

    def gradient(weights: np.ndarray, leak_hazard: float) -> np.ndarray:
        evidence = np.bincount(sentence_idx, weights[cue_idx], len(bag_idx))
        total_hazard = leak_hazard + np.bincount(
            bag_idx, _hazard(evidence), len(labels)
        )
        bag_grad = np.where(
            labels, np.exp(-total_hazard) / np.expm1(-total_hazard), 1.0
        )
        sentence_grad = bag_grad[bag_idx] / (1 + np.exp(-evidence - _BIAS))
        return np.append(
            np.bincount(cue_idx, sentence_grad[sentence_idx], len(weights))
            + _L2_PENALTY * weights,
            bag_grad.sum(),
        )

    return gradient


def _fit(
    bags: pa.Array, labels: np.ndarray, precision: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit the weights and leak by minimising the loss with resilient backpropagation (Rprop)."""
    gradient = _loss_gradient(bags, labels)
    # The last parameter is the log of the leak hazard.
    lower_bounds = np.append(np.zeros(len(precision)), np.log(_MIN_LEAK))
    params = np.maximum(
        np.append(np.log(precision / (1 - precision)) - _BIAS, -np.inf), lower_bounds
    )
    step = np.full(len(params), 0.05)
    prev_direction = np.zeros(len(params))
    for _ in range(_STEPS):
        direction = np.sign(gradient(params[:-1], np.exp(params[-1])))
        step = np.minimum(
            step * np.where(direction * prev_direction < 0, 0.5, 1.2), 0.1
        )
        params = np.maximum(params - step * direction, lower_bounds)
        prev_direction = direction
    return params[:-1], float(-np.expm1(-np.exp(params[-1])))
