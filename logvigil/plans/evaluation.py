"""Model evaluation from logged scores."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logvigil.functions.lookups import lookup_class_name
from logvigil.operators.metrics import (
    binary_metrics,
    binary_quality,
    binned_auc,
    is_number,
    multiclass_metrics,
    roc_auc,
    format_metric,
    threshold_curve,
)
from logvigil.sources.tables import load_class_names, read_side_table, read_table

METRIC_TITLES = {
    "auc": "AUC",
    "accuracy": "Accuracy",
    "precision": "Precision",
    "recall": "Recall",
    "f1": "F1 Score",
}
BEST_TOLERANCE = 1e-9

_BY_MODEL = ["model"]


def _read_binary_scores(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "past_binary_scores")


def _read_class_scores(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "past_class_scores")


def binary_model_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Compute each binary model's confusion matrix counts, accuracy, precision, recall and F1."""
    return binary_metrics(_read_binary_scores(spark, source), _BY_MODEL)


def binary_model_auc(spark: SparkSession, source: str) -> DataFrame:
    """Compute each binary model's exact ROC AUC, counting ties as 0.5."""
    return roc_auc(_read_binary_scores(spark, source), _BY_MODEL)


def approx_binned_auc(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each binary model's ROC AUC from binned scores, avoiding a full sort."""
    return binned_auc(_read_binary_scores(spark, source), _BY_MODEL).select(
        "model",
        (F.col("positives") + F.col("negatives")).alias("scored"),
        F.col("auc").alias("auc_estimate"),
    )


def alert_threshold_curve(spark: SparkSession, source: str) -> DataFrame:
    """Compute each binary model's ROC and precision curves, and flag the best-F1 threshold."""
    return threshold_curve(_read_binary_scores(spark, source), _BY_MODEL)


def multiclass_model_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Compute each multiclass model's accuracy, and its weighted precision, recall and F1."""
    metrics = multiclass_metrics(_read_class_scores(spark, source), _BY_MODEL)
    return metrics.drop("normal_rows", "predicted_anomalies")


def prediction_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Count requests per multiclass model and predicted class, ranked by class name."""
    category = lookup_class_name(F.col("prediction"), load_class_names(spark, source))
    category_window = Window.partitionBy("model").orderBy(
        F.asc_nulls_last("category"), "prediction"
    )
    return (
        _read_class_scores(spark, source)
        .filter(is_number("prediction"))
        .groupBy("model", "prediction")
        .agg(category.alias("category"), F.count("*").alias("requests"))
        .withColumn("sort_no", F.row_number().over(category_window))
    )


def class_confusion_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Build each model's confusion matrix; the shares on the diagonal are recall and precision."""
    class_names = load_class_names(spark, source)
    axes = ("label", "prediction")
    cells = (
        _read_class_scores(spark, source)
        .filter(is_number("label") & is_number("prediction"))
        .groupBy("model", *axes)
        .agg(
            *(
                lookup_class_name(F.col(axis), class_names).alias(f"{axis}_name")
                for axis in axes
            ),
            F.count("*").alias("requests"),
        )
    )
    requests = F.col("requests")
    shares = {
        f"{axis}_share": requests
        / F.sum(requests).over(Window.partitionBy("model", axis))
        for axis in axes
    }
    return cells.withColumns(shares)


def model_comparison_report(spark: SparkSession, source: str) -> DataFrame:
    """Unpivot all logged models' metrics, and flag the best model for each task and metric."""

    def unpivot_metrics(metrics: DataFrame, task: str) -> DataFrame:
        metric_names = [name for name in METRIC_TITLES if name in metrics.columns]
        scores = [F.col(name).alias(METRIC_TITLES[name]) for name in metric_names]
        return metrics.unpivot(
            [F.lit(task).alias("task"), "model"], scores, "metric", "score"
        )

    binary = binary_quality(
        read_side_table(spark, source, "past_binary_scores"), _BY_MODEL
    )
    multiclass = multiclass_metrics(
        read_side_table(spark, source, "past_class_scores"), _BY_MODEL
    )
    report = unpivot_metrics(binary, "binary").unionByName(
        unpivot_metrics(multiclass, "multiclass")
    )
    score = F.col("score")
    gap_to_best = F.max(score).over(Window.partitionBy("task", "metric")) - score
    is_best = F.coalesce(gap_to_best <= BEST_TOLERANCE, F.lit(False))
    return report.withColumns({"score_text": format_metric(score), "is_best": is_best})


def model_agreement(spark: SparkSession, source: str) -> DataFrame:
    """Compute pairwise agreement between binary models, and which is correct when they disagree.

    Requests are pre-aggregated by their combination of predictions, so model pairs are exploded
    for those few combinations rather than for every request.
    """
    prediction = F.col("prediction")
    prediction_struct = F.struct(
        "model",
        (prediction == 1).alias("flags"),
        prediction.eqNullSafe(F.col("label")).alias("is_right"),
    )
    combinations = (
        _read_binary_scores(spark, source)
        .filter((prediction == 0) | (prediction == 1))
        .groupBy("request_id")
        .agg(F.sort_array(F.collect_set(prediction_struct)).alias("verdicts"))
        .groupBy("verdicts")
        .count()
    )
    remaining_models = F.slice("verdicts", F.col("place") + 2, F.size("verdicts"))
    pairs = combinations.select(
        "*", F.posexplode("verdicts").alias("place", "a")
    ).withColumn("b", F.explode(remaining_models))

    def count_requests_if(condition):
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    a_flagged = F.col("a.flags")
    b_flagged = F.col("b.flags")
    model_columns = [
        F.col("a.model").alias("model_a"),
        F.col("b.model").alias("model_b"),
    ]
    return pairs.groupBy(*model_columns).agg(
        F.sum("count").alias("shared"),
        count_requests_if(a_flagged & b_flagged).alias("both_flag"),
        count_requests_if(a_flagged & ~b_flagged).alias("only_a"),
        count_requests_if(~a_flagged & b_flagged).alias("only_b"),
        count_requests_if(~a_flagged & ~b_flagged).alias("neither_flags"),
        count_requests_if((a_flagged != b_flagged) & F.col("a.is_right")).alias(
            "a_right"
        ),
        count_requests_if((a_flagged != b_flagged) & F.col("b.is_right")).alias(
            "b_right"
        ),
        (count_requests_if(a_flagged == b_flagged) / F.sum("count")).alias("agreement"),
    )
