"""Per-client alert tracking: a watch list, alert episodes, and the requests before each alert."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logvigil.anomalies import CONTEXT_SECONDS
from logvigil.functions.lookups import lookup_class_name
from logvigil.functions.numbers import floor_div
from logvigil.functions.times import epoch_to_date
from logvigil.models.saved_forest import BINARY, MULTICLASS
from logvigil.operators.joins import lookup_join, many_to_many_join
from logvigil.operators.spans import merge_spans
from logvigil.sources.versioned import MergeableAggregation
from logvigil.streaming.history import StreamHistory
from logvigil.streaming.runs import RunningJob, StreamRun, cached

# Session gap, set to the longest pause within a slow burst.
EPISODE_GAP_SECONDS = 600

_LATEST_FIELDS = ("last_alert", "last_message_id", "last_category", "last_path")
_CLIENT_AGGREGATION = MergeableAggregation(
    ["ip"],
    {
        "alerts": "sum(alerts)",
        "first_alert": "min(first_alert)",
        **{
            name: f"max(struct({', '.join(_LATEST_FIELDS)})).{name}"
            for name in _LATEST_FIELDS
        },
    },
)

# An episode is inserted with weight 1, and retracted by appending a copy with weight -1.
_EPISODE_SCHEMA = "ip string, start bigint, end bigint, alerts bigint, max_probability double, weight bigint"
_EPISODE_AGGREGATION = MergeableAggregation(
    ["ip", "start", "end", "alerts", "max_probability"],
    {"weight": "sum(weight)"},
    "weight != 0",
)
_CONTEXT_SCHEMA = "alert_id bigint, message_id bigint, ip string, seconds_before int, path string, status int"


def start_watch_list(run: StreamRun) -> RunningJob:
    """Upsert one row per client flagged by the multiclass detector into ``watch_list``."""
    alerts = (
        run.alerts(MULTICLASS)
        .dropna(subset="ip")
        .select(
            "ip",
            F.lit(1).alias("alerts"),
            F.col("event_time").alias("first_alert"),
            F.col("event_time").alias("last_alert"),
            lookup_class_name(F.col("prediction"), run.class_names()).alias(
                "last_category"
            ),
            F.col("path").alias("last_path"),
            F.col("message_id").alias("last_message_id"),
        )
    )
    return run.upsert("watch_list", alerts, _CLIENT_AGGREGATION)


def stream_client_alert_upsert(
    spark: SparkSession, source: str, **settings
) -> DataFrame:
    """Maintain a client watch list; late alerts are counted but never overwrite newer ones."""
    return (
        start_watch_list(StreamRun(spark, source, **settings))
        .finish()
        .drop("last_message_id")
    )


def start_alert_episodes(run: StreamRun) -> RunningJob:
    """Sessionise each client's binary alerts into ``episodes``, partitioned by end date.

    An alert can only extend or merge episodes of the same client that end after it or shortly
    before it. Each batch reads those episodes and writes only the ones that change.
    """
    alerts = (
        run.alerts(BINARY)
        .dropna(subset="ip")
        .select(
            "ip",
            F.col("unix_time").alias("start"),
            F.col("unix_time").alias("end"),
            F.lit(1).alias("alerts"),
            F.col("probability").alias("max_probability"),
        )
    )
    schema = StructType.fromDDL(_EPISODE_SCHEMA)
    episodes = run.table(
        "episodes", schema, epoch_to_date(F.col("end")), fold=_EPISODE_AGGREGATION
    )
    agg_exprs = [
        F.sum("alerts").alias("alerts"),
        F.max("max_probability").alias("max_probability"),
    ]

    def get_candidate_partitions(batch: DataFrame) -> list[str]:
        if not episodes.partitions:
            return []
        min_date_expr = epoch_to_date(F.min("start") - EPISODE_GAP_SECONDS).cast(
            "string"
        )
        min_date = batch.agg(min_date_expr).first()[0]
        return [date for date in episodes.partitions if min_date and date >= min_date]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            partitions = get_candidate_partitions(batch)
            existing = episodes.read(partitions).drop("weight")
            if partitions:
                existing = lookup_join(
                    existing, batch.select("ip").distinct(), ["ip"], "semi"
                )
            merged = merge_spans(
                batch.unionByName(existing), ["ip"], EPISODE_GAP_SECONDS, agg_exprs
            )
            retracted = existing.withColumn("weight", F.lit(-1))
            episodes.append(
                merged.withColumn("weight", F.lit(1)).unionByName(retracted), batch_id
            )

    def read_episodes() -> DataFrame:
        bounds = (
            F.timestamp_seconds(bound).alias(f"{bound}_time")
            for bound in ("start", "end")
        )
        return episodes.read().select("ip", *bounds, "alerts", "max_probability")

    return RunningJob(
        [run.each_batch("episodes", alerts, process_batch)], read_episodes
    )


def stream_alert_episodes(spark: SparkSession, source: str, **settings) -> DataFrame:
    """Sessionise each client's alerts into episodes, so that a burst is reported once.

    An episode continues while consecutive alerts are within ten minutes of each other. A late alert
    may extend an episode or merge two.
    """
    return start_alert_episodes(StreamRun(spark, source, **settings)).finish()


def start_alert_context(run: StreamRun) -> RunningJob:
    """Append each alert and its client's requests in the preceding minute to ``alert_context``.

    Either side may arrive arbitrarily late, so a stream-stream join would need unbounded state.
    Instead, requests are stored in ``request_history``, partitioned by date, and each alert-request
    pair is emitted by the batch in which the second of the two arrives.
    """
    is_alert = (F.col("prediction") != 0).alias("is_alert")
    requests = run.scored(BINARY).dropna(subset="ip")
    requests = requests.select(
        "ip", "unix_time", "message_id", "path", "status", is_alert
    )
    history = StreamHistory(
        run, "request_history", requests.schema, "unix_time", rebalance=False
    )
    context = run.table(
        "alert_context", StructType.fromDDL(_CONTEXT_SCHEMA), rebalance=False
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            stored = history.of_same_clients(batch, CONTEXT_SECONDS)
            pairs = _join_preceding_requests(
                batch.filter("is_alert"), batch.unionByName(stored)
            )
            if history.table.partitions:
                pairs = pairs.unionByName(
                    _join_preceding_requests(stored.filter("is_alert"), batch)
                )
            context.append(pairs, batch_id)
            history.table.append(batch, batch_id)

    query = run.each_batch("alert_context", requests, process_batch)
    return RunningJob([query], context.read)


def _join_preceding_requests(alerts: DataFrame, requests: DataFrame) -> DataFrame:
    """Run a range join as an equi-join on the two minute buckets in an alert's lookback window."""
    minute = floor_div(F.col("unix_time"), CONTEXT_SECONDS)
    alerts = alerts.select(
        "ip",
        F.explode(F.array(minute - 1, minute)).alias("minute"),
        F.col("message_id").alias("alert_id"),
        F.col("unix_time").alias("alert_time"),
    )
    requests = requests.withColumn("minute", minute)
    seconds_before = (F.col("alert_time") - F.col("unix_time")).cast("int")
    return (
        many_to_many_join(requests, alerts, ["ip", "minute"], spread_by="message_id")
        .withColumn("seconds_before", seconds_before)
        .filter(F.col("seconds_before").between(0, CONTEXT_SECONDS))
        .filter(F.col("alert_id") != F.col("message_id"))
        .select("alert_id", "message_id", "ip", "seconds_before", "path", "status")
    )


def stream_alert_context(spark: SparkSession, source: str, **settings) -> DataFrame:
    """Join each binary alert to the same client's requests in the preceding minute.

    Emits one row per alert and request. For floods, ``summarise_alert_context`` emits far fewer.
    """
    return start_alert_context(StreamRun(spark, source, **settings)).finish()
