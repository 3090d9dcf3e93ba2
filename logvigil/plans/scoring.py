"""Batch scoring of stored requests with the deployed detectors, and reports on the results."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logvigil.anomalies import BURSTS, CONTEXT_SECONDS, FIRST_ERROR_STATUS
from logvigil.functions.lookups import lookup_class_name, lookup_value
from logvigil.functions.numbers import floor_div
from logvigil.functions.times import (
    MILLISECOND,
    epoch_micros,
    utc_date,
    epoch_to_timestamp_ntz,
)
from logvigil.models.deployed import load_detectors
from logvigil.models.saved_forest import BINARY, MULTICLASS, WhatIf
from logvigil.operators.features import binary_examples, filter_complete_rows
from logvigil.operators.messages import to_requests
from logvigil.operators.rates import add_rolling_sums
from logvigil.operators.spans import sessionize
from logvigil.schemas import FEATURES, NUMBER_FEATURES
from logvigil.sources.labelled import read_labelled
from logvigil.sources.tables import load_class_names
from logvigil.sources.topics import open_topic


def score_requests_batch(
    spark: SparkSession, source: str, *, detectors: str | None = None
) -> DataFrame:
    """Return each detector's prediction, raw score and probability for every complete request."""
    models = load_detectors(spark, detectors or source, BINARY, MULTICLASS)
    requests = filter_complete_rows(read_labelled(spark, source))
    return (
        models.verdicts(requests, binary=BINARY, multiclass=MULTICLASS)
        .unpivot("row_id", [BINARY, MULTICLASS], "detector", "verdict")
        .select("row_id", "detector", "verdict.*")
    )


def detector_recall_by_category(
    spark: SparkSession, source: str, *, detectors: str | None = None
) -> DataFrame:
    """Count the labelled requests that the deployed detectors flag and miss, by category."""
    detectors = detectors or source
    models = load_detectors(spark, detectors, BINARY, MULTICLASS)
    predicted_name = lookup_class_name(
        F.col("multiclass.prediction"), load_class_names(spark, detectors)
    )
    binary_alert = F.col("binary.prediction") != 0
    multiclass_alert = F.col("multiclass.prediction") != 0
    requests = filter_complete_rows(read_labelled(spark, source)).filter(
        F.isnotnull("category")
    )
    return (
        models.verdicts(requests, binary=BINARY, multiclass=MULTICLASS)
        .groupBy("category")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(binary_alert).alias("binary_alerts"),
            F.count_if(multiclass_alert).alias("multiclass_alerts"),
            F.count_if(~binary_alert & ~multiclass_alert).alias("missed_by_both"),
            F.count_if(predicted_name == F.col("category")).alias("named_right"),
            (F.count_if(binary_alert) / F.count("*")).alias("binary_share"),
        )
    )


def incident_detection_delay(
    spark: SparkSession, source: str, *, detectors: str | None = None
) -> DataFrame:
    """Sessionize labelled bursts into incidents and measure the time to the first binary alert.

    Consecutive rows of a category share an incident if they are within that category's maximum gap.
    """
    models = load_detectors(spark, detectors or source, BINARY)
    requests = filter_complete_rows(read_labelled(spark, source)).filter(
        F.col("category").isin(*BURSTS)
    )
    event_micros = epoch_micros(F.col("time"))
    is_alert = F.col("prediction") != 0
    events = models.score(requests, BINARY).select(
        "category",
        event_micros.alias("tick"),
        F.lit(1).alias("requests"),
        is_alert.cast("int").alias("alerts"),
        F.when(is_alert, event_micros).alias("first_alert"),
    )
    max_gaps = {name: burst.gap[1] * burst.gap_unit for name, burst in BURSTS.items()}
    incidents = sessionize(
        events,
        ["category"],
        lookup_value(F.col("category"), max_gaps, "bigint"),
        [
            F.sum("requests").alias("requests"),
            F.sum("alerts").alias("alerts"),
            F.min("first_alert").alias("first_alert"),
        ],
    )
    return incidents.select(
        "category",
        epoch_to_timestamp_ntz(F.col("start")).alias("start_time"),
        epoch_to_timestamp_ntz(F.col("end")).alias("end_time"),
        "requests",
        "alerts",
        floor_div(F.col("first_alert") - F.col("start"), MILLISECOND).alias("delay_ms"),
    )


def detector_feature_ablation(
    spark: SparkSession, source: str, *, detectors: str | None = None
) -> DataFrame:
    """Set each feature to zero or null in turn and count the binary predictions that change."""
    models = load_detectors(spark, detectors or source, BINARY)
    ablations = {
        f"without_{name}": WhatIf(
            BINARY, {name: F.lit(0 if name in NUMBER_FEATURES else None)}
        )
        for name in FEATURES
    }
    examples = binary_examples(read_labelled(spark, source))
    predictions = models.verdicts(examples, whole=BINARY, **ablations)

    def build_ablation_metrics(feature: str):
        baseline = F.col("whole.prediction")
        ablated = F.col(f"without_{feature}.prediction")
        return F.struct(
            F.lit(feature).alias("feature"),
            F.count("*").alias("examples"),
            F.count_if(baseline > ablated).alias("alerts_lost"),
            F.count_if(baseline < ablated).alias("alerts_gained"),
            F.count_if(baseline == F.col("label")).alias("correct_before"),
            F.count_if(ablated == F.col("label")).alias("correct_after"),
        )

    metrics = predictions.agg(
        F.array(*map(build_ablation_metrics, FEATURES)).alias("effects")
    )
    return metrics.select(F.inline("effects"))


def top_alerting_clients(
    spark: SparkSession, source: str, *, detectors: str | None = None, places: int = 10
) -> DataFrame:
    """Return each day's top ``places`` clients by binary alert count, for operator triage."""
    models = load_detectors(spark, detectors or source, BINARY)
    requests = to_requests(open_topic(spark, source).read()).dropna(subset="ip")
    alert_time = F.when(F.col("prediction") != 0, F.col("event_time"))
    client_stats = (
        models.score(requests, BINARY)
        .groupBy(utc_date("event_time").alias("event_date"), "ip")
        .agg(
            F.count(alert_time).alias("alerts"),
            F.count("*").alias("requests"),
            F.min(alert_time).alias("first_alert"),
            F.max(alert_time).alias("last_alert"),
        )
        .filter(F.col("alerts") > 0)
    )
    rank = F.row_number().over(
        Window.partitionBy("event_date").orderBy(F.desc("alerts"), "ip")
    )
    ranked = client_stats.select(
        "event_date", rank.alias("place"), *client_stats.columns[1:]
    )
    return ranked.filter(F.col("place") <= places)


def summarise_alert_context(
    spark: SparkSession, source: str, *, detectors: str | None = None
) -> DataFrame:
    """Aggregate a client's trailing minute of activity for each second in which it raised alerts.

    The ``recent_`` totals cover that second and the 60 before it. ``stream_alert_context`` lists
    the individual requests for every alert, which is too verbose when a client floods the server;
    this returns at most one row per client per second.
    """
    models = load_detectors(spark, detectors or source, BINARY)
    requests = to_requests(open_topic(spark, source).read()).dropna(subset="ip")
    metrics = {
        "requests": F.count("*"),
        "errors": F.count_if(F.col("status") >= FIRST_ERROR_STATUS),
        "bytes": F.sum("size"),
        "alerts": F.count_if(F.col("prediction") != 0),
    }
    per_second_totals = (
        models.score(requests, BINARY)
        .groupBy("ip", F.col("unix_time").alias("tick"))
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    rolling_specs = {f"recent_{name}": (name, CONTEXT_SECONDS + 1) for name in metrics}
    return (
        add_rolling_sums(per_second_totals, ["ip"], rolling_specs)
        .filter(F.col("alerts") > 0)
        .select(
            "ip",
            F.timestamp_seconds("tick").alias("event_time"),
            "alerts",
            *rolling_specs,
        )
    )
