import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from logvigil.definitions import load_sql_definition
from logvigil.models.autoencoder import Autoencoder
from logvigil.plans.discovery import cluster_client_behaviour
from logvigil.plans.labelled_files import export_replay_log
from logvigil.plans.novelty import autoencoder_anomaly_scores
from logvigil.sources.tables import constant_table
from tests.helpers import (
    auc,
    log_line,
    query,
    collect_tuples,
    write_log_table,
    write_table,
)


def test_clients_are_assigned_to_nearest_centroid(spark, data):
    clients_pdf = (
        cluster_client_behaviour(spark, data).toPandas().set_index("ip").sort_index()
    )
    by_ip = (
        query(data, load_sql_definition("parse_log_records")).to_pandas().groupby("ip")
    )
    features_pdf = pd.DataFrame(
        {
            "requests": by_ip.size(),
            "error_share": by_ip.status.agg(lambda statuses: (statuses >= 400).mean()),
            "non_get_share": by_ip["method"].agg(
                lambda methods: (methods != "GET").mean()
            ),
            "path_variety": by_ip.path.nunique() / by_ip.size(),
        }
    )
    pd.testing.assert_frame_equal(clients_pdf[features_pdf.columns], features_pdf)

    points = features_pdf.assign(requests=np.log(features_pdf.requests))
    points = (points - points.mean()) / points.std(ddof=0)
    centroids = points.groupby(clients_pdf.cluster).mean()
    distances = np.linalg.norm(points.values[:, None] - centroids.values, axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    np.testing.assert_allclose(
        clients_pdf.distance, distances[range(len(points)), clients_pdf.cluster]
    )
    assert (distances.argmin(axis=1) == clients_pdf.cluster).mean() >= 0.95
    assert (clients_pdf.distance**2).sum() <= 0.6 * (points.values**2).sum()


@pytest.mark.parametrize("clients", [0, 1, 7])
def test_clients_with_identical_features_share_one_cluster(spark, tmp_path, clients):
    lines = [log_line(f"ip{n}") for n in range(clients)] * 3
    clustered_df = cluster_client_behaviour(spark, write_log_table(tmp_path, lines))
    assert (
        collect_tuples(clustered_df.select("cluster", "distance"))
        == [(0, 0.0)] * clients
    )


def test_autoencoder_learns_2d_subspace_and_detects_outliers(spark):
    rng = np.random.default_rng(0)
    inliers = rng.normal(size=(30_200, 2)) @ rng.normal(size=(2, 8)) / 2
    outliers = rng.normal(size=(200, 8)) * inliers.std(axis=0)

    def create_points_df(points):
        return constant_table(
            spark, [(point,) for point in points], "point array<double>"
        )

    model = Autoencoder.fit(
        create_points_df(inliers[200:]), 8, F.hash("point"), epochs=6, seed=1
    )

    def compute_reconstruction_mse(points):
        df = create_points_df(points)
        return np.mean(collect_tuples(df.select(model.squared_errors(df.point))))

    assert compute_reconstruction_mse(inliers[:200]) < 0.05 * inliers.var()
    assert compute_reconstruction_mse(outliers) > 0.3 * inliers.var()


def test_autoencoder_flags_one_to_two_percent_and_ranks_known_anomalies_high(
    spark, data
):
    scores_pdf = autoencoder_anomaly_scores(spark, data).toPandas()
    records_pdf = (
        query(data, load_sql_definition("parse_log_records"))
        .to_pandas()
        .dropna(subset="time")
    )
    errors = scores_pdf.reconstruction_error
    assert sorted(scores_pdf.line_id) == sorted(records_pdf.line_id)
    assert 0.01 <= scores_pdf.is_anomaly.mean() <= 0.02
    assert errors[scores_pdf.is_anomaly].min() >= errors[~scores_pdf.is_anomaly].max()
    for rule in ("detect_cross_field_requests", "detect_size_anomalies"):
        known_anomaly_ids = query(data, load_sql_definition(rule))[
            "line_id"
        ].to_pylist()
        assert auc(scores_pdf.line_id.isin(known_anomaly_ids), errors) >= 0.9


def test_reconstruction_error_predicts_withheld_labels(spark, data, tmp_path):
    lines_df = export_replay_log(spark, data).select(
        "row_id", F.lit("a.log"), "line_no", "line"
    )
    source = write_table(tmp_path, "access_lines", lines_df.collect())
    scores_pdf = autoencoder_anomaly_scores(spark, source).toPandas()
    anomalies = query(data, "SELECT row_id FROM labelled_requests WHERE anomalous = 1")
    is_anomalous = scores_pdf.line_id.isin(anomalies["row_id"].to_pylist())
    assert auc(is_anomalous, scores_pdf.reconstruction_error) >= 0.8
    assert is_anomalous[scores_pdf.is_anomaly].mean() >= 5 * is_anomalous.mean()


def test_anomaly_rate_stays_in_range_for_identical_requests(spark, tmp_path):
    source = write_log_table(tmp_path, [log_line()] * 10_000)
    scores_pdf = autoencoder_anomaly_scores(spark, source, epochs=1).toPandas()
    assert 0.01 <= scores_pdf.is_anomaly.mean() <= 0.02
