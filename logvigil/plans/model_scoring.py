"""Batch scoring of a stored log with detectors trained and saved by this library."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logvigil.models.algorithms import BINARY_ALGORITHMS
from logvigil.models.detector import Detector, add_verdicts
from logvigil.operators.features import with_unix_time
from logvigil.operators.parsing import parse_timestamped_records
from logvigil.plans.deployment import deploy_saved_detector
from logvigil.plans.model_selection import compare_binary_models
from logvigil.sources.logs import read_numbered_lines
from logvigil.sources.scratch import resolve_output_folder

_OUTPUT_FIELDS = ("ip", "time", "status")


def score_log(spark: SparkSession, source: str, *, model: str) -> DataFrame:
    """Score every timestamped record with the detector (of any type) saved at ``model``.

    ``raw_scores`` and ``probabilities`` have one value per class. A missing size defaults to 0.
    """
    prediction_columns = [
        "prediction",
        "predicted_category",
        "raw_scores",
        "probabilities",
    ]
    detector = Detector.load(spark, model)
    return detector.score(_read_requests(spark, source)).select(
        "line_id", *_OUTPUT_FIELDS, *prediction_columns
    )


def score_log_with_saved_models(
    spark: SparkSession,
    source: str,
    *,
    training: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Score a log with the four models saved by a binary comparison, and deploy the best one.

    The comparison runs on the labelled table in ``training``, which defaults to ``source``. Its
    models are reloaded from ``output`` and score the log in a single pass, producing one row per
    record and model. The ``is_best`` model is deployed to ``output/deployed``, for use as a
    ``detectors`` folder.
    """
    output = resolve_output_folder(spark, output)
    comparison = compare_binary_models(spark, training or source, output=output)
    is_best = dict(comparison.select("model", "is_best").collect())
    scoring_specs = {}
    for algorithm in BINARY_ALGORITHMS:
        model_path = f"{output}/{algorithm.name}"
        prediction_struct = F.struct(
            F.lit(algorithm.title).alias("model"),
            *_OUTPUT_FIELDS,
            F.col("raw_scores")[0].alias("normal_score"),
            F.col("raw_scores")[1].alias("raw_score"),
            F.col("probabilities")[1].alias("probability"),
            "prediction",
            F.lit(is_best[algorithm.title]).alias("is_best"),
        )
        scoring_specs[algorithm.name] = (
            Detector.load(spark, model_path),
            prediction_struct,
        )
        if is_best[algorithm.title]:
            deploy_saved_detector(spark, model_path, output=f"{output}/deployed")
    scored = add_verdicts(_read_requests(spark, source), scoring_specs)
    return scored.select(
        "line_id", F.inline(F.array(*(algo.name for algo in BINARY_ALGORITHMS)))
    )


def _read_requests(spark: SparkSession, source: str) -> DataFrame:
    return with_unix_time(
        parse_timestamped_records(read_numbered_lines(spark, source))
    ).fillna({"size": 0})
