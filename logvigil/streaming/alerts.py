"""Score the message stream with the deployed detectors."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logvigil.functions.lookups import lookup_class_name
from logvigil.functions.times import utc_date
from logvigil.models.deployed import load_detectors
from logvigil.models.saved_forest import BINARY, MULTICLASS, SavedDetectors
from logvigil.operators.messages import requests_of_events
from logvigil.schemas import FEATURES, REQUEST_FIELDS
from logvigil.sources.tables import file_stream_reader
from logvigil.streaming.feeds import start_event_feed
from logvigil.streaming.runs import (
    CLASS_ALERT_INTERVAL,
    EVENT_INTERVAL,
    RunningJob,
    StreamRun,
)

_TIE_TOLERANCE = 1e-9


def start_binary_alerts(run: StreamRun) -> RunningJob:
    """Append the binary detector's alerts to ``binary_alerts`` as soon as they are detected."""
    scored = run.scored(BINARY).withColumnRenamed("timestamp", "event_timestamp")
    return _append_binary_alerts(run, scored)


def _append_binary_alerts(run: StreamRun, scored: DataFrame) -> RunningJob:
    columns = [
        "message_id",
        "partition_no",
        "event_timestamp",
        *REQUEST_FIELDS,
        "probability",
    ]
    return run.append("binary_alerts", scored.filter("prediction != 0").select(columns))


def stream_binary_alerts(spark: SparkSession, source: str, **settings) -> DataFrame:
    """Emit every request that the deployed binary detector classifies as anomalous."""
    alerts = start_binary_alerts(StreamRun(spark, source, **settings)).finish()
    return alerts.drop("partition_no", "event_timestamp")


def start_multiclass_alerts(run: StreamRun) -> RunningJob:
    """Append the multiclass detector's alerts to ``class_alerts``."""
    category = lookup_class_name(F.col("prediction"), run.class_names()).alias(
        "category"
    )
    alerts = run.alerts(MULTICLASS).select(
        "message_id", *REQUEST_FIELDS, "prediction", category, "probability"
    )
    return run.append("class_alerts", alerts, CLASS_ALERT_INTERVAL)


def stream_multiclass_alerts(spark: SparkSession, source: str, **settings) -> DataFrame:
    """Emit every anomaly flagged by the deployed multiclass detector, with its predicted class."""
    return start_multiclass_alerts(StreamRun(spark, source, **settings)).finish()


def start_scoring_service(run: StreamRun) -> RunningJob:
    """Start the event feed and the binary alerts; the result counts both by partition and day.

    Alerts come from a second query that streams from the committed event table. Each message is
    therefore decoded once, and every alert has a matching event even if either query stops.
    """
    detectors = load_detectors(run.spark, run.detectors, BINARY)
    event_job = start_event_feed(replace(run, console=False, strip_protocol=False))
    queries = list(event_job.queries)
    with RunningJob(queries, event_job.result).stopped_on_error():
        schema = (event_job.result() if run.live else event_job.finish()).schema
        reader = file_stream_reader(
            run.spark, run.files_per_batch if run.console else None
        )
        committed_events = reader.schema(schema).parquet(f"{run.output}/events")
        requests = requests_of_events(committed_events, run.strip_protocol)
        alert_job = _append_binary_alerts(run, detectors.score(requests, BINARY))
        queries += alert_job.queries
        if run.console:
            queries += run.append("events", committed_events, EVENT_INTERVAL).queries
    return RunningJob(
        queries, lambda: _reconcile(event_job.result(), alert_job.result())
    )


def _reconcile(events: DataFrame, alerts: DataFrame) -> DataFrame:
    group_cols = ["partition_no", utc_date("event_timestamp").alias("broker_date")]
    combined = events.select(
        *group_cols, F.col("message_id").alias("event_id")
    ).unionByName(
        alerts.select(*group_cols, F.col("message_id").alias("alert_id")),
        allowMissingColumns=True,
    )
    return combined.groupBy("partition_no", "broker_date").agg(
        F.count("event_id").alias("events"),
        F.count("alert_id").alias("alerts"),
        F.max("event_id").alias("last_message_id"),
    )


def stream_events_and_alerts(spark: SparkSession, source: str, **settings) -> DataFrame:
    """Write an event table and an alert table from one source, and count the rows in each."""
    return start_scoring_service(StreamRun(spark, source, **settings)).finish()


def start_alert_explanations(run: StreamRun) -> RunningJob:
    """Append one row per binary alert and feature to ``alert_explanations``."""
    forests = SavedDetectors.load(run.spark, run.detectors, BINARY)
    alerts = forests.explain(
        forests.score(run.requests(), BINARY).filter("prediction != 0"), BINARY
    )
    contributions = F.col("contributions")
    feature_structs = (
        F.struct(
            F.lit(name).alias("feature"),
            F.col(name).cast("string").alias("feature_value"),
            contributions[index].alias("contribution"),
            "baseline",
            "probability",
            (contributions[index] >= F.array_max(contributions) - _TIE_TOLERANCE).alias(
                "is_main"
            ),
        )
        for index, name in enumerate(FEATURES)
    )
    explanations = alerts.select("message_id", F.inline(F.array(*feature_structs)))
    return run.append("alert_explanations", explanations)


def explain_alerts(spark: SparkSession, source: str, **settings) -> DataFrame:
    """Explain each binary alert by decomposing its probability into feature contributions.

    The probability is the forest's ``baseline`` plus the eight contributions, the largest of which
    is flagged by ``is_main``. The detector must be a forest that is deployed as tables.
    """
    return start_alert_explanations(StreamRun(spark, source, **settings)).finish()
