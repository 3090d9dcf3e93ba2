"""Tests for scoring stored logs, streams and replayed training data with saved models."""

import json
import math
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from logvigil.anomalies import BINARY_CLASSES, STANDARD_CLASSES
from logvigil.definitions import load_sql_definition
from logvigil.models.algorithms import LOGISTIC_REGRESSION, random_forest
from logvigil.models.training import fit_and_save
from logvigil.operators.features import (
    binary_examples,
    class_examples,
    filter_complete_rows,
)
from logvigil.operators.messages import to_requests
from logvigil.plans.deployment import deploy_saved_detector
from logvigil.plans.model_scoring import score_log, score_log_with_saved_models
from logvigil.plans.scoring import detector_feature_ablation, score_requests_batch
from logvigil.sources.labelled import read_labelled
from logvigil.sources.topics import open_topic
from logvigil.streaming.alerts import stream_binary_alerts
from tests.helpers import auc, query, collect_sorted_tuples


def test_scores_log_with_four_saved_models_and_deploys_best(spark, data, output):
    scores = score_log_with_saved_models(spark, data, output=output).toPandas()
    records = query(
        data, f"FROM ({load_sql_definition('parse_log_records')}) WHERE time NOTNULL"
    )
    assert scores.model.nunique() == 4 and scores.model[scores.is_best].nunique() == 1
    assert (scores.prediction == (scores.probability > 0.5)).all()
    for model, model_scores in scores.groupby("model"):
        assert sorted(model_scores.line_id) == sorted(records["line_id"].to_pylist())
        assert (
            auc(model_scores.status.isin([429, 503]), model_scores.probability) >= 0.75
        )
        margin = model_scores.raw_score - model_scores.normal_score * (
            model != "Logistic Regression"
        )
        expected = (
            model_scores.raw_score / 20
            if model == "Random Forest"
            else 1 / (1 + np.exp(-margin))
        )
        np.testing.assert_allclose(model_scores.probability, expected)

    deployed_scores = score_log(
        spark, data, model=f"{output}/deployed/binary"
    ).toPandas()
    best_scores = (
        scores[scores.is_best].set_index("line_id").loc[deployed_scores.line_id]
    )
    np.testing.assert_array_equal(
        deployed_scores.raw_scores.str[1], best_scores.raw_score
    )


def test_deployment_preserves_scores_across_model_types_and_sizes(
    spark, tiny_data, tmp_path, output
):
    labelled_df = read_labelled(spark, tiny_data)
    multiclass_df = class_examples(labelled_df, STANDARD_CLASSES)
    training_configs = {
        "binary": (binary_examples(labelled_df), BINARY_CLASSES, random_forest(40, 8)),
        "multiclass": (multiclass_df, STANDARD_CLASSES, LOGISTIC_REGRESSION),
    }
    models = {
        name: fit_and_save(*config, str(tmp_path))
        for name, config in training_configs.items()
    }
    for *_, algorithm in training_configs.values():
        deploy_saved_detector(spark, f"{tmp_path}/{algorithm.name}", output=output)
    with pytest.raises(FileExistsError):
        deploy_saved_detector(spark, f"{tmp_path}/random_forest", output=output)

    scored_df = score_requests_batch(spark, tiny_data, detectors=output)
    columns = ["row_id", "prediction", "probability"]
    for name, model in models.items():
        expected = collect_sorted_tuples(
            model.score(filter_complete_rows(labelled_df)).select(columns)
        )
        assert (
            collect_sorted_tuples(
                scored_df.where(scored_df.detector == name).select(columns)
            )
            == expected
        )
    scored_messages_df = models["binary"].score(
        to_requests(open_topic(spark, tiny_data).read())
    )
    alerts_df = stream_binary_alerts(spark, tiny_data, detectors=output)
    assert collect_sorted_tuples(alerts_df) == collect_sorted_tuples(
        scored_messages_df.where("prediction = 1")[alerts_df.columns]
    )
    assert (
        len(detector_feature_ablation(spark, tiny_data, detectors=output).collect())
        == 8
    )
    assert (
        len(
            score_log(spark, tiny_data, model=f"{output}/multiclass").first().raw_scores
        )
        == 7
    )
