from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from loadlens.llm import quality_classifier, queries
from loadlens.llm.factorization_machine import FactorizationMachine, SparseRows
from loadlens.llm.quality_classifier import (
    filter_documents,
    score_documents,
    train_quality_model,
)
from loadlens.llm.tables import SCHEMAS
from tests.comparing import assert_rows, collect_sorted_rows
from tests.llm.corpora import documents, make_edge_case_rows, prose, table


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    weights = rng.standard_normal((4, 9)) / 2
    values = rng.random(6)
    features = np.array([0, 2, 3, 5, 7, 8])
    terms = weights[:, features] * values
    logit = terms[0].sum() + sum(
        left @ right for left, right in combinations(terms[1:].T, 2)
    )
    actual = FactorizationMachine(weights).probabilities(
        SparseRows(features, values, np.r_[0, 6])
    )
    assert actual == pytest.approx([1 / (1 + np.exp(-logit))])


def test_features_match_hand_computed_values():
    batch = pa.record_batch({"text": ["Go 4 it, go 4 it,\n#"], "tags": [[200]]})
    features, values, _ = quality_classifier._extract_features(batch)
    # Ratios over 19 bytes: uppercase, digits, punctuation, symbols, spaces and newlines, then repetition ratios.
    ratios = [1 / 19, 2 / 19, 2 / 19, 1 / 19, 5 / 19, 1 / 19, 3 / 7, 1 / 5]
    dense = np.bincount(features, values)[: 1 + 9 * 8]
    assert dense[1:].reshape(9, 8).mean(axis=1) == pytest.approx(
        [3 / 16, *np.sqrt(ratios)]
    )
    assert values[features >= 128].tolist() == [1, 0.5, 0.5, 0.5, 0.5]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(rng.standard_normal((4, 5)) / 2)
    labels = np.array([0, 1])
    rows = SparseRows(np.array([0, 2, 3, 1, 2, 4]), rng.random(6), np.array([0, 3, 6]))

    def compute_loss() -> float:
        return -np.log(np.abs(1 - labels - model.probabilities(rows))).sum()

    (_, gradients), loss_before = model.slopes(rows, labels), compute_loss()
    delta = 1e-7 * rng.standard_normal(gradients.shape)
    model.weights[:] += delta
    assert compute_loss() - loss_before == pytest.approx(
        (gradients * delta).sum(), rel=1e-4
    )


def test_learns_interaction_between_text_and_metadata(spark):
    # Uppercase text is positive in one source and negative in the other, which no linear model can learn.
    def make_row(doc_id: int) -> tuple:
        text = prose(doc_id, 60)
        return doc_id, text.upper() if doc_id % 2 else text, None, "ab"[doc_id // 2 % 2]

    positive_ids = [doc_id for doc_id in range(440) if doc_id % 4 in (0, 3)]
    labels = [(doc_id, int(doc_id in positive_ids)) for doc_id in range(400)]
    labels = table(
        spark, SCHEMAS["labels"], [*labels, labels[0], (1, None), (None, 1), (-1, 0)]
    )
    docs = documents(spark, map(make_row, range(440)), "score", "label", "draw", "tags")
    model = train_quality_model(docs, labels, ["source", "n_chars"])
    filtered_df = filter_documents(docs.filter("doc_id >= 400"), model, 0.5)
    assert_rows(
        filtered_df,
        "doc_id score",
        [(doc_id, "mine") for doc_id in positive_ids if doc_id >= 400],
    )


def test_edge_case_scores_are_independent_of_row_order(spark):
    labels = table(
        spark, SCHEMAS["labels"], [(doc_id, doc_id % 2) for doc_id in range(-5, 101)]
    )
    results = []
    for rows in (make_edge_case_rows(), make_edge_case_rows()[::-1]):
        docs = documents(spark, rows, "score")
        model = train_quality_model(
            docs, labels, most_docs=8, most_bytes=10_000, steps=20
        )
        results.append(
            collect_sorted_rows(score_documents(docs, model), "doc_id", "text", "score")
        )
    assert results[0] == results[1] and len(results[0]) == len(make_edge_case_rows())
    assert all(0 < score < 1 for *_, score in results[0])


def test_handles_empty_labels_and_documents(spark):
    empty_df = documents(spark, [])
    model = train_quality_model(empty_df, table(spark, SCHEMAS["labels"], []))
    assert score_documents(empty_df, model).collect() == []
    assert collect_sorted_rows(
        score_documents(documents(spark, [(1, "text")]), model), "score"
    ) == [(0.5,)]
    assert filter_documents(documents(spark, [(1, "text")]), model, 0.5).count() == 1


def test_predicts_both_classes_on_held_out_documents(spark, recorded):
    labels = spark.read.parquet(f"{recorded}/labels.parquet")
    held_out_df = (
        queries.score_quality(spark, recorded).filter("held_out").join(labels, "doc_id")
    )
    (_, false_positive_rate), (_, recall) = collect_sorted_rows(
        held_out_df.groupBy("quality").avg("predicted")
    )
    assert false_positive_rate <= 0.1 and recall >= 0.97
