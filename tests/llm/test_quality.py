"""Test the quality classifier's FTRL updates, edge-case handling and held-out accuracy."""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from scoremill.llm import queries
from scoremill.llm.quality import Ftrl, NgramHasher, train_classifier
from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, create_dataframe, given, generate_text

LABEL_SCHEMA = "doc_id long, label int"
TEXTS = [generate_text(n, 40) if n % 3 else f"spam{n} " * 40 for n in range(90)]
LABEL_ROWS = [(n, int(n % 3 > 0)) for n in range(90)]


def test_ftrl_updates_match_per_coordinate_reference():
    learner = Ftrl(epochs=2)
    vectors = NgramHasher(bits=8).vectors(pa.array(TEXTS))
    z, n = defaultdict(float), defaultdict(float)

    def compute_weight(i):
        denominator = (learner.beta + math.sqrt(n[i])) / learner.alpha + learner.l2
        return (
            0.0
            if abs(z[i]) <= learner.l1
            else -(z[i] - math.copysign(learner.l1, z[i])) / denominator
        )

    examples = np.split(
        np.column_stack([vectors.features, vectors.values]),
        np.cumsum(vectors.sizes)[:-1],
    )
    for example, (_, label) in list(zip(examples, LABEL_ROWS, strict=True)) * 2:
        error = (
            1 / (1 + math.exp(-sum(compute_weight(i) * x for i, x in example))) - label
        )
        for i, x in example:
            z[i] += error * x - (
                math.sqrt(n[i] + (error * x) ** 2) - math.sqrt(n[i])
            ) / learner.alpha * compute_weight(i)
            n[i] += (error * x) ** 2
    assert learner.fit(vectors, np.array(LABEL_ROWS)[:, 1], 256) == pytest.approx(
        [compute_weight(i) for i in range(256)]
    )


def test_feature_vectors_are_independent_of_batching():
    hasher = NgramHasher(order=3)
    texts = [text or "" for text in EDGE_CASE_TEXTS] + ["one", "one one"]
    batch_vectors = hasher.vectors(pa.array(texts))
    single_vectors = [hasher.vectors(pa.array([text])) for text in texts]
    assert all(
        np.array_equal(batch_array, np.concatenate(parts))
        for batch_array, *parts in zip(batch_vectors, *single_vectors, strict=True)
    )
    assert [
        float(vector.values[1:] @ vector.values[1:]) for vector in single_vectors[3:]
    ] == pytest.approx([1] * 7)


def test_sharded_model_is_order_independent_and_scores_edge_cases(spark):
    documents = [
        *enumerate(TEXTS + EDGE_CASE_TEXTS),
        (None, "other " * 40),
        (1, TEXTS[1]),
    ]
    labels = [*LABEL_ROWS, *LABEL_ROWS[:5], (None, 1), (2, None), (4, 7), (1000, 0)]
    model, retrained_model = (
        train_classifier(
            create_dataframe(spark, documents[::step], partitions=n),
            create_dataframe(spark, labels, LABEL_SCHEMA),
            shard_examples=30,
        )
        for step, n in ((1, 3), (-1, 1))
    )
    assert np.array_equal(model.weights, retrained_model.weights)
    documents_df = create_dataframe(spark, documents)
    scores = model.score(documents_df).collect()
    assert len(scores) == len(documents) and all(0 <= row.score <= 1 for row in scores)
    scores_by_id = dict(scores)
    assert (
        all((scores_by_id[doc_id] >= 0.5) == label for doc_id, label in LABEL_ROWS)
        and scores_by_id[None] < 0.3
    )
    assert scores_by_id[90] == scores_by_id[91] == scores_by_id[92]
    filtered_df = model.keep(documents_df, scores_by_id[90])
    assert_same_rows(
        filtered_df,
        [
            row
            for row in documents_df.collect()
            if scores_by_id[row.doc_id] >= scores_by_id[90]
        ],
    )


def test_score_is_one_half_without_training_examples(spark):
    model = train_classifier(
        create_dataframe(spark, []), create_dataframe(spark, LABEL_ROWS, LABEL_SCHEMA)
    )
    invalid_utf8_df = spark.sql("SELECT 1L AS doc_id, string(X'61FF20C3') AS text")
    assert_same_rows(model.score(invalid_utf8_df), [(1, 0.5)])
    assert model.score(create_dataframe(spark, [])).isEmpty()


def test_held_out_labels_are_predicted_without_a_shuffle(spark, ordinary_dir):
    scores_df = queries.quality_scores(spark, ordinary_dir)
    labels = dict(given(ordinary_dir, "labels", "doc_id", "quality"))
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in scores_df.collect()
        if row.held_out and row.doc_id in labels
    ]
    assert np.mean(is_correct) > 0.97
    assert "Exchange" not in get_physical_plan(scores_df)
