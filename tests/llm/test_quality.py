"""Tests that the rule ensemble trains on a small labelled set and that Spark scoring matches the fitted rules."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    sample,
    with_conflicting_columns,
)
from tests.support import physical_plan, rows
from tillbook.llm import queries
from tillbook.llm.quality import (
    fit_quality_model,
    filter_by_quality,
    score_quality,
    compute_text_statistics,
)
from tillbook.llm.rule_ensemble import fit_rule_ensemble, evaluate_rule
from tillbook.operators.relations import create_small_df


def labels(spark, pairs):
    return create_small_df(spark, pairs, "doc_id bigint, label int")


def make_spam_text(seed):
    """Generate deliberately corrupted, low-quality text."""
    return prose(seed).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def model(spark):
    texts = [prose(n) if n % 2 else make_spam_text(n) for n in range(60)]
    label_rows = [(n, n % 2) for n in range(60)] + [
        (1, 1),
        (2, None),
        (None, 1),
        (999, 0),
    ]
    return fit_quality_model(
        with_conflicting_columns(documents(spark, [*texts, (1, texts[1])])),
        labels(spark, label_rows),
    )


def test_text_statistics_match_expected_values():
    assert compute_text_statistics("Go go go.\n\n#1 #1\n#1 #1") == pytest.approx(
        (
            7,
            15 / 7,
            7 / 3,
            1 / 22,
            4 / 22,
            1 / 22,
            4 / 22,
            4 / 7,
            4 / 7,
            3 / 7,
            1 / 3,
            1 / 3,
        )
    )
    assert not any(compute_text_statistics(""))


def test_learns_conjunction_and_lasso_prunes_most_rules():
    features = dict(zip("abcd", np.random.default_rng(0).random((4, 2000))))
    y_true = (features["a"] > 0.4) & (features["b"] <= 0.7)
    fitted = fit_rule_ensemble(
        features, y_true.astype(float), trees=30, depth=3, penalty=2
    )
    top_rule = max(fitted.weights, key=lambda rule: abs(fitted.weights[rule]))
    assert (evaluate_rule(top_rule, features) == y_true).all()
    assert len(fitted.weights) < 10 and " and " in str(fitted)


def test_predicts_holdout_labels(spark, medium_dir):
    scored = {
        row.doc_id: row for row in queries.quality_scores(spark, medium_dir).collect()
    }
    assert sorted(scored) == sorted(*sample(medium_dir, "documents", "doc_id"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0)
        for row in scored.values()
    )
    assert all(row.predicted == (row.score >= 0.3) for row in scored.values())
    labelled = zip(*sample(medium_dir, "labels", "doc_id", "quality"))
    assert (
        np.mean(
            [
                scored[doc_id].predicted == label
                for doc_id, label in labelled
                if scored[doc_id].held_out
            ]
        )
        > 0.96
    )


def test_edge_case_scores_match_fitted_rules(spark, model):
    input_rows = [
        *enumerate([*EDGE_CASE_TEXTS, prose(99, 300_000), make_spam_text(98)]),
        (None, "no id"),
        (3, "x"),
    ]
    df = with_conflicting_columns(documents(spark, input_rows))
    scored_df = score_quality(df, model)
    assert scored_df.columns == df.columns
    actual = scored_df.collect()
    assert [(row.doc_id, row.text, row.statistics) for row in actual] == [
        (*pair, "my statistics") for pair in input_rows
    ]
    for row in actual:
        features = compute_text_statistics(row.text or "")._asdict()
        log_odds = model.intercept + sum(
            weight
            for rule, weight in model.weights.items()
            if evaluate_rule(rule, features)
        )
        assert row.score == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_scores_invalid_utf8(spark, model):
    invalid_utf8_df = spark.range(1).select(
        F.col("id").alias("doc_id"), F.expr("string(X'61FF62') AS text")
    )
    assert 0 <= score_quality(invalid_utf8_df, model).first().score <= 1


def test_filter_evaluates_udf_once_without_shuffle(spark, model):
    filtered_df = filter_by_quality(
        documents(spark, [prose(100), make_spam_text(101)]), model
    )
    assert physical_plan(filtered_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in physical_plan(filtered_df)
    assert rows(filtered_df) == [(0, prose(100))]


@pytest.mark.parametrize(
    "texts, known, score",
    [([], [(0, 1)], 1 / 2), (["a", "b"], [(0, 1), (1, 1)], 3 / 4)],
)
def test_falls_back_to_prior_without_both_classes(spark, texts, known, score):
    fitted = fit_quality_model(documents(spark, texts), labels(spark, known))
    assert not fitted.weights and 1 / (1 + np.exp(-fitted.intercept)) == pytest.approx(
        score
    )
    assert rows(score_quality(documents(spark, texts), fitted), "score") == [
        (pytest.approx(score),)
    ] * len(texts)
