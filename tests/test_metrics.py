import random

import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)

from logvigil.operators.metrics import binned_auc, multiclass_metrics, roc_auc
from logvigil.sources.tables import constant_table, read_table


def test_roc_auc_matches_mllib(spark, data):
    scores_df = (
        read_table(spark, data, "past_binary_scores")
        .filter("model = 'forest_v1'")
        .dropna()
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="raw_score", numBins=0)
    assert roc_auc(scores_df, ["model"]).first().auc == pytest.approx(
        evaluator.evaluate(scores_df)
    )


def test_weighted_metrics_match_mllib(spark, data):
    scores_df = (
        read_table(spark, data, "past_class_scores")
        .filter("model = 'forest_v1'")
        .dropna()
    )
    metrics = multiclass_metrics(scores_df, ["model"]).first()
    assert [
        metrics.accuracy,
        metrics.precision,
        metrics.recall,
        metrics.f1,
    ] == pytest.approx(
        [
            MulticlassClassificationEvaluator(metricName=name).evaluate(scores_df)
            for name in ("accuracy", "weightedPrecision", "weightedRecall", "f1")
        ]
    )


def test_binned_auc_approximates_exact_auc_across_score_distributions(spark):
    rng = random.Random(2)
    extremes = [1e300, float("-inf")]
    models = {
        "smooth": lambda label: rng.gauss(label, 1),
        "outliers": lambda label: rng.choice(
            [*extremes, *[rng.gauss(label, 1) / 1e9] * 9]
        ),
        "one big tie": lambda label: rng.choice(
            [0.0, -0.0, 0.0, rng.random() - label / 3]
        ),
        "huddled positives": lambda label: (
            0.5 + rng.random() / 1e6 if label else rng.random()
        ),
        "constant": lambda label: 3.0,
    }
    labels = [float(rng.random() < 0.3) for _ in range(20_000)]
    rows = [
        (name, label, score(label))
        for name, score in models.items()
        for label in labels
    ]
    rows += [("one positive", float(n == 77), float(n)) for n in range(3_000)]
    rows += [("no positives", 0.0, 1.0), ("nothing to rank", 1.0, None)]
    scores_df = constant_table(
        spark, rows, "model string, label double, raw_score double"
    )

    exact = {row.model: row[1:] for row in roc_auc(scores_df, ["model"]).collect()}
    binned = {row.model: row[1:] for row in binned_auc(scores_df, ["model"]).collect()}

    assert binned == {
        model: pytest.approx(row, abs=0.002) for model, row in exact.items()
    }
