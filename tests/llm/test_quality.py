import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logvigil.llm.quality import fit_quality_model, filter_by_quality, text_statistics
from logvigil.llm.queries import is_held_out, quality_scores
from tests.helpers import auc
from tests.llm.corpora import (
    documents,
    random_text,
    sorted_tuples,
    with_conflicting_columns,
)

HIGH_QUALITY_TEXTS = [random_text(seed, 80 + seed) for seed in range(40)]
# Synthetic low-quality texts: uppercase with exclamation marks, and keyword lists.
LOW_QUALITY_TEXTS = [
    text.upper().replace(" ", "!! ") for text in HIGH_QUALITY_TEXTS[:10]
]
LOW_QUALITY_TEXTS += [text.replace(" ", " | ") for text in HIGH_QUALITY_TEXTS[10:20]]


def make_labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    labels = [
        (doc_id, int(doc_id < len(HIGH_QUALITY_TEXTS)))
        for doc_id in range(len(HIGH_QUALITY_TEXTS + LOW_QUALITY_TEXTS))
    ]
    edge_case_labels = [labels[0], (None, 1), (3, None), (4, 7), (999, 0)]
    docs = with_conflicting_columns(
        documents(
            spark, [*enumerate(HIGH_QUALITY_TEXTS + LOW_QUALITY_TEXTS), (None, "x")]
        )
    )
    return fit_quality_model(
        docs, make_labels(spark, labels + edge_case_labels), pooling=0.3, shrinkage=0.1
    )


def test_scores_match_regularised_gaussian_densities(spark, model):
    negatives, positives = (
        text_statistics(pa.array(texts))
        for texts in (LOW_QUALITY_TEXTS, HIGH_QUALITY_TEXTS)
    )
    priors = np.array([21, 41]) / 62
    covariances = [np.cov(features.T, bias=True) for features in (negatives, positives)]
    pooled_cov = priors[0] * covariances[0] + priors[1] * covariances[1]
    diagonal_cov = np.diag(
        np.maximum(np.vstack([negatives, positives]).var(axis=0), 1e-4)
    )
    mixed_texts = [
        HIGH_QUALITY_TEXTS[0][: 40 * n] + LOW_QUALITY_TEXTS[10][40 * n :]
        for n in range(20)
    ]
    features = text_statistics(pa.array(mixed_texts))
    log_densities = []
    for prior, class_features, covariance, class_model in zip(
        priors, (negatives, positives), covariances, model
    ):
        regularised_cov = (
            0.9 * (0.7 * covariance + 0.3 * pooled_cov) + 0.1 * diagonal_cov
        )
        deviations = features - class_features.mean(axis=0)
        squared_distances = (
            deviations @ np.linalg.inv(regularised_cov) * deviations
        ).sum(axis=1)
        log_densities.append(
            np.log(prior)
            - (np.linalg.slogdet(regularised_cov)[1] + squared_distances) / 2
        )
        assert class_model.log_density(features) == pytest.approx(log_densities[-1])
    scores = (
        documents(spark, enumerate(mixed_texts))
        .select(model.score(F.col("text")))
        .collect()
    )
    assert [score for (score,) in scores] == pytest.approx(
        np.exp(log_densities[1] - np.logaddexp(*log_densities))
    )


def test_statistics_use_full_text_and_are_independent_of_batching():
    long_text = random_text(1, 300_000)
    texts = ["a b", None, "", long_text, long_text + " $$$", "c"]
    batch_stats = text_statistics(pa.array(texts))
    assert np.isfinite(batch_stats).all()
    assert (
        batch_stats == [text_statistics(pa.array([t], pa.string()))[0] for t in texts]
    ).all()
    assert (batch_stats[1] == batch_stats[2]).all() and (
        batch_stats[3] != batch_stats[4]
    ).any()


def test_filter_evaluates_each_row_by_text_only(spark, model):
    high_quality_text = random_text(100, 90)
    rows = [
        (1, high_quality_text),
        (1, high_quality_text),
        (None, high_quality_text),
        (1, LOW_QUALITY_TEXTS[0]),
        (2, None),
        (3, ""),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    filtered_df = filter_by_quality(docs, model)
    assert sorted_tuples(filtered_df.collect()) == sorted_tuples(
        docs.where(F.col("text") == high_quality_text).collect()
    )
    assert filter_by_quality(documents(spark, []), model).count() == 0


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_filter_keeps_all_rows_when_training_class_is_missing(spark, labels, score):
    docs = documents(
        spark,
        [
            (0, HIGH_QUALITY_TEXTS[0]),
            (1, HIGH_QUALITY_TEXTS[1]),
            (2, LOW_QUALITY_TEXTS[0]),
            (3, None),
        ],
    )
    prior_only_model = fit_quality_model(docs, make_labels(spark, labels))
    scores = [
        value
        for (value,) in docs.select(prior_only_model.score(F.col("text"))).collect()
    ]
    assert scores == pytest.approx([score, score, score, 0])
    assert filter_by_quality(docs, prior_only_model).count() == 4


def test_predicts_held_out_labels_without_leakage(spark, data, tmp_path):
    labels = spark.read.parquet(f"{data}/labels.parquet")
    scores = quality_scores(spark, data)
    held_out = scores.where("held_out").join(labels, "doc_id").toPandas()
    assert (held_out.predicted == held_out.quality).mean() > 0.97
    assert auc(held_out.quality == 1, held_out.score) > 0.98

    flipped_label = F.when(is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    spark.read.parquet(f"{data}/documents.parquet").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    retrained_scores = dict(
        quality_scores(spark, str(tmp_path)).select("doc_id", "score").collect()
    )
    assert retrained_scores == pytest.approx(
        dict(scores.select("doc_id", "score").collect())
    )
