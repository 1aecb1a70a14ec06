import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.samples import (
    make_corpus_df,
    keeps_clutter,
    read_parquet_rows,
    table,
    random_words,
)
from tests.samples import collect_sorted_rows
from wayline.llm import jobs
from wayline.llm.toxicity import ToxicityModel, _loss_gradient
from wayline.llm.words import Words

# Made-up insults.
INSULTS = ["zorgwump", "jyxquaff", "vuzzwick"]
VOCABULARY = random_words(random.Random(0), 300)


def sentences(rng, n):
    return [" ".join(rng.choices(VOCABULARY, k=7)) + "." for _ in range(n)]


def make_labels_df(spark, rows):
    return table(spark, "doc_id long, toxic int", rows)


@pytest.fixture(scope="module")
def training(spark):
    rng, rows = random.Random(1), []
    for doc_id in range(400):
        doc_sentences = sentences(rng, rng.randint(1, 30))
        if doc_id % 5 == 0:
            doc_sentences.insert(
                rng.randrange(len(doc_sentences)),
                f"{rng.choice(VOCABULARY)} {rng.choice(INSULTS)}!",
            )
        rows.append((doc_id, " ".join(doc_sentences)))
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    return make_corpus_df(spark, [*rows, rows[0], (401, None)]), make_labels_df(
        spark, [*labels, (0, 1), (1, None), (None, 1), (401, 0)]
    )


@pytest.fixture(scope="module")
def model(training):
    return ToxicityModel.fit(*training)


def test_locates_toxic_sentences_from_document_level_labels(spark, model):
    long_text = " ".join(sentences(random.Random(2), 20_000))
    rows = [
        (1, f"{long_text} You ZORGWUMP! {long_text}"),
        (2, long_text),
        (3, None),
        (4, ""),
        *[(None, "jyxquaff\nvuzzwick")] * 2,
    ]
    scored_rows = model.score(
        make_corpus_df(spark, rows).withColumn("score", F.lit("mine"))
    ).collect()
    assert [row.predicted for row in scored_rows] == [1, 0, 0, 0, 1, 1]
    assert [
        scored_rows[0].text[start:end] for start, end, _ in scored_rows[0].offending
    ] == ["You ZORGWUMP! "]
    assert scored_rows[2].score == scored_rows[3].score == pytest.approx(model.leak)
    first_score, second_score = (
        sentence.score for sentence in scored_rows[4].offending
    )
    assert (
        scored_rows[4].score
        == scored_rows[5].score
        == pytest.approx(1 - (1 - model.leak) * (1 - first_score) * (1 - second_score))
    )
    assert keeps_clutter(scored_rows)


def test_reloaded_model_drops_toxic_documents(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    docs_df = make_corpus_df(
        spark, [(1, "a zorgwump"), (2, None), (3, VOCABULARY[0])]
    ).withColumn("score", F.lit("mine"))
    assert (
        collect_sorted_rows(
            ToxicityModel.load(spark, str(tmp_path / "model")).drop_toxic(docs_df)
        )
        == collect_sorted_rows(docs_df)[1:]
    )


@pytest.mark.parametrize("bound", [{"max_docs": 1}, {"max_chars": 10}])
def test_score_is_near_zero_without_toxic_training_examples(spark, training, bound):
    limited_model = ToxicityModel.fit(*training, **bound)
    assert collect_sorted_rows(
        limited_model.score(make_corpus_df(spark, [(1, "zorgwump")])), "round(score, 2)"
    ) == [(0,)]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(
            ToxicityModel.fit(
                make_corpus_df(spark, []), make_labels_df(spark, [])
            ).score(make_corpus_df(spark, []))
        )
        == []
    )


def test_held_out_labels_do_not_affect_training(spark, training):
    docs_df, labels_df = training
    flipped_labels_df = labels_df.withColumn(
        "toxic", F.expr("IF(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic)")
    )
    assert (
        jobs.train_toxicity_model(docs_df, flipped_labels_df).weights.tolist()
        == jobs.train_toxicity_model(docs_df, labels_df).weights.tolist()
    )


def test_held_out_precision_and_recall_exceed_thresholds(spark, large_town):
    labels = dict(read_parquet_rows(large_town, "labels", "doc_id", "toxic"))
    scored_rows = jobs.toxicity_scores(spark, large_town).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scored_rows
    )
    predictions_and_labels = [
        (row.predicted, labels[row.doc_id])
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    ]
    true_positives, false_positives, false_negatives = (
        predictions_and_labels.count(case) for case in ((1, 1), (1, 0), (0, 1))
    )
    assert (
        true_positives / (true_positives + false_positives) > 0.9
        and true_positives / (true_positives + false_negatives) > 0.8
    )


def sentence_score(weight_sum):
    return 1 - (1 + math.exp(-4)) / (1 + math.exp(weight_sum - 4))


def test_scores_match_reference_implementation(spark, model):
    rng = random.Random(3)
    feature_weights = dict(zip(model.cues.tolist(), model.weights.tolist()))

    def get_word_weight(word):
        return feature_weights.get(
            int(Words([word]).hashes[0]), 0
        ) + feature_weights.get(~int(Words([word[:4]]).hashes[0]), 0)

    docs = [
        [rng.choices(VOCABULARY + INSULTS * 10, k=5) for _ in range(n)]
        for n in range(1, 9)
    ]
    texts = [". ".join(map(" ".join, doc)) for doc in docs]
    scored_df = model.score(
        make_corpus_df(spark, list(enumerate(texts))), sentence_threshold=0
    )
    for doc, (_, doc_score, sentence_scores) in zip(
        docs,
        collect_sorted_rows(scored_df, "doc_id", "score", "offending.score AS each"),
    ):
        expected = [
            sentence_score(sum(map(get_word_weight, sentence))) for sentence in doc
        ]
        assert sentence_scores == pytest.approx(expected)
        assert doc_score == pytest.approx(
            1 - (1 - model.leak) * math.prod(1 - score for score in expected)
        )


def test_loss_gradient_matches_finite_differences():
    rng = random.Random(4)
    docs = [
        [rng.choices(range(5), k=rng.randrange(3)) for _ in range(rng.randrange(4))]
        for _ in range(40)
    ]
    is_toxic = np.arange(40) % 3 == 0

    def compute_loss(params):
        *weights, leak = params
        non_toxic_probs = [
            math.prod(
                1 - sentence_score(sum(weights[feature] for feature in features))
                for features in doc
            )
            for doc in docs
        ]
        likelihoods = np.abs(is_toxic - math.exp(-leak) * np.array(non_toxic_probs))
        return 0.01 * sum(weight**2 for weight in weights) - np.log(likelihoods).sum()

    doc_features = pa.array(
        [
            [
                {"start": position, "cue": feature}
                for position, features in enumerate(doc)
                for feature in features
            ]
            for doc in docs
        ]
    )
    params = np.array([0.5, 1, 2, 3, 5, 0.1])
    numerical_gradient = [
        (compute_loss(params + step) - compute_loss(params - step)) / 2e-6
        for step in 1e-6 * np.eye(6)
    ]
    assert _loss_gradient(doc_features, is_toxic)(
        params[:-1], params[-1]
    ) == pytest.approx(numerical_gradient, abs=1e-5)
