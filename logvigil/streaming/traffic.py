"""Streaming request counts: per minute, per client over a sliding window, and for heavy hitters."""

import math
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logvigil.anomalies import FIRST_ERROR_STATUS
from logvigil.functions.numbers import floor_div, total
from logvigil.functions.times import utc_date
from logvigil.models.saved_forest import BINARY
from logvigil.operators.messages import ALLOWED_DELAY_SECONDS, with_event_watermark
from logvigil.session import fewer_shuffle_partitions
from logvigil.sources import files
from logvigil.sources.tables import constant_table, file_stream_reader
from logvigil.sources.versioned import MergeableAggregation
from logvigil.streaming.history import StreamHistory
from logvigil.streaming.runs import IMMEDIATE_INTERVAL, RunningJob, StreamRun, cached

WINDOW_SECONDS = 60
SLIDE_SECONDS = 10

# Each shuffle partition becomes a state store, and the state is only one row per open minute.
_MAX_STATE_STORES = 4
# The initial watermark is the Unix epoch. Shift event times by 2,000 years so none precedes it.
_WATERMARK_SHIFT_SECONDS = 2_000 * 365 * 86_400
_PARTIAL_COUNT_SCHEMA = "unix_time bigint, requests bigint"
_LOAD_METRICS = ("requests", "errors", "bytes_sent")
_MINUTE_AGGREGATION = MergeableAggregation(
    ["minute_start"], {name: f"sum({name})" for name in (*_LOAD_METRICS, "alerts")}
)
_LATEST_COUNTS_AGGREGATION = MergeableAggregation(
    ["ip", "window_start"],
    {name: f"max_by({name}, requests)" for name in _LOAD_METRICS},
)
_SUMMARY_SCHEMA = (
    "ip string, request_estimate bigint, total_requests bigint, max_shortfall bigint"
)


def _floor_to(seconds: int) -> Column:
    return floor_div(F.col("unix_time"), seconds) * seconds


def _request_load_columns() -> list[Column]:
    is_error = F.col("status") >= FIRST_ERROR_STATUS
    values = (F.lit(1), is_error.cast("int"), F.col("size"))
    return [
        value.alias(name) for name, value in zip(_LOAD_METRICS, values, strict=True)
    ]


def _sum_by(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in df.drop(*keys).columns)
    )


def start_minute_traffic(run: StreamRun) -> RunningJob:
    """Upsert one row per minute of event time into ``minute_traffic``."""
    requests = run.scored(BINARY).select(
        F.timestamp_seconds(_floor_to(60)).alias("minute_start"),
        *_request_load_columns(),
        F.col("prediction").alias("alerts"),
    )
    month = F.trunc(utc_date("minute_start"), "month")
    return run.upsert("minute_traffic", requests, _MINUTE_AGGREGATION, month)


def stream_minute_traffic(spark: SparkSession, source: str, **settings) -> DataFrame:
    """Aggregate requests, errors, bytes and alerts per minute, updating as late messages arrive."""
    return start_minute_traffic(StreamRun(spark, source, **settings)).finish()


def start_closed_minute_counts(run: StreamRun, final: bool = False) -> RunningJob:
    """Append each minute to ``closed_minutes`` once the watermark passes it, and evict its state.

    The first query pre-aggregates each bounded micro-batch by minute into ``partial_counts``. The
    second sums those counts with a watermark. It starts after the first has processed the backlog,
    so file and partition order cannot make any request late. ``final`` then closes all windows.
    """
    if final:
        run.refuse("live")
    folder = f"{run.output}/partial_counts"
    if not files.exists(run.spark, folder):
        files.write_text(run.spark, f"{folder}/_created", "")
    partial_run = replace(run, console=False)
    _start_partial_counts(replace(partial_run, live=False), folder).finish()
    if final:
        _write_end_marker(run.spark, folder)

    reader = file_stream_reader(run.spark, whole_backlog=True).schema(
        _PARTIAL_COUNT_SCHEMA
    )
    shifted_time = F.timestamp_seconds(F.col("unix_time") + _WATERMARK_SHIFT_SECONDS)
    partial_counts = reader.parquet(folder, recursiveFileLookup=True).withColumn(
        "event_time", shifted_time
    )
    by_minute = with_event_watermark(partial_counts).groupBy(
        F.window("event_time", "1 minute")
    )
    with fewer_shuffle_partitions(run.spark, _MAX_STATE_STORES):
        append_job = run.append(
            "closed_minutes", _minute_counts(by_minute.agg(F.sum("requests")))
        )
    if not run.live:
        return append_job
    with append_job.stopped_on_error():
        partial_job = _start_partial_counts(partial_run, folder)
    return RunningJob(partial_job.queries + append_job.queries, append_job.result)


def _start_partial_counts(run: StreamRun, folder: str) -> RunningJob:
    def process_batch(batch: DataFrame, batch_id: int) -> None:
        by_minute = batch.groupBy(_floor_to(60).alias("minute"))
        counts = by_minute.agg(
            F.max("unix_time").alias("unix_time"), F.count("*").alias("requests")
        )
        _write_partial_counts(counts.drop("minute"), f"{folder}/batch-{batch_id:012d}")

    query = run.each_batch(
        "partial_counts",
        run.requests().select("unix_time"),
        process_batch,
        IMMEDIATE_INTERVAL,
    )
    return RunningJob([query], lambda: _read_partial_counts(run.spark, folder))


def _write_end_marker(spark: SparkSession, folder: str) -> None:
    """Write a zero-count sentinel row that advances the watermark just past the last minute."""
    last_minute = (
        _read_partial_counts(spark, folder)
        .filter("requests > 0")
        .agg(F.max(_floor_to(60)))
        .first()
    )
    if last_minute[0] is not None:
        end = last_minute[0] + 60 + ALLOWED_DELAY_SECONDS
        _write_partial_counts(
            constant_table(spark, [(end, 0)], _PARTIAL_COUNT_SCHEMA),
            f"{folder}/end-{end}",
        )


def _write_partial_counts(counts: DataFrame, path: str) -> None:
    if not files.exists(counts.sparkSession, path):
        with files.published(counts.sparkSession, path) as staging_path:
            counts.write.parquet(staging_path)


def _read_partial_counts(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_PARTIAL_COUNT_SCHEMA).parquet(
        folder, recursiveFileLookup=True
    )


def _minute_counts(windows: DataFrame) -> DataFrame:
    start = F.timestamp_seconds(
        F.unix_seconds("window.start") - _WATERMARK_SHIFT_SECONDS
    )
    counts = windows.toDF("window", "requests").filter("requests > 0")
    return counts.select(start.alias("minute_start"), "requests")


def stream_closed_minute_counts(
    spark: SparkSession, source: str, *, final: bool = False, **settings
) -> DataFrame:
    """Emit each minute's request count once, using a ten-second watermark delay for late data.

    ``final`` marks the input as complete, so its last windows are also closed and appended. A
    run without an ``output`` cannot be resumed and is always final. Otherwise those windows stay
    open for the next run, and are read from the state store to complete the result.
    """
    run = StreamRun(spark, source, **settings)
    final = final or not (run.live or settings.get("output"))
    closed_counts = start_closed_minute_counts(run, final).finish()
    checkpoint = run.checkpoint_folder("closed_minutes")
    if final or not files.list_names(spark, f"{checkpoint}/commits"):
        return closed_counts
    open_windows = spark.read.load(checkpoint, "statestore").select(
        "key.window", "value.sum"
    )
    return closed_counts.unionByName(_minute_counts(open_windows))


def start_rolling_client_rates(run: StreamRun, min_requests: int = 20) -> RunningJob:
    """Write per-client one-minute sliding windows that reach ``min_requests`` to ``busy_windows``.

    Requests can arrive arbitrarily late, so no window could ever be evicted from a state store.
    Instead, each client's ten-second sums are stored in ``client_slices``, partitioned by day. Each
    batch is combined with neighbouring slices to recompute the affected windows, and the results
    supersede the earlier counts.
    """
    requests = run.requests().dropna(subset="ip")
    requests = requests.select(
        "ip", _floor_to(SLIDE_SECONDS).alias("slice"), *_request_load_columns()
    )
    slice_sums = _sum_by(requests, "ip", "slice")
    slice_history = StreamHistory(run, "client_slices", slice_sums.schema, "slice")
    windows_schema = _recompute_windows(
        slice_sums.withColumn("is_new", F.lit(True))
    ).schema
    day = utc_date("window_start")
    windows = run.table(
        "busy_windows", windows_schema, day, fold=_LATEST_COUNTS_AGGREGATION
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(_sum_by(batch, "ip", "slice")) as new_slices:
            stored_slices = slice_history.of_same_clients(new_slices, WINDOW_SECONDS)
            combined = new_slices.withColumn("is_new", F.lit(True)).unionByName(
                stored_slices, allowMissingColumns=True
            )
            windows.append(
                _recompute_windows(combined).filter(F.col("requests") >= min_requests),
                batch_id,
            )
            slice_history.table.append(new_slices, batch_id)

    return RunningJob(
        [run.each_batch("busy_windows", requests, process_batch, IMMEDIATE_INTERVAL)],
        windows.read,
    )


def _recompute_windows(slices: DataFrame) -> DataFrame:
    """Recompute the totals of every window that contains a new slice.

    Each slice belongs to six windows. It is shuffled once, by client and window start hour, before
    being exploded into them. A slice near an hour boundary is sent to both hours.
    """
    lookback_seconds = WINDOW_SECONDS - SLIDE_SECONDS
    first_start = F.col("slice") - lookback_seconds
    last_start = F.col("slice")
    start = F.col("start")
    hours = F.array_distinct(
        F.array(floor_div(first_start, 3_600), floor_div(last_start, 3_600))
    )
    return (
        slices.withColumn("hour", F.explode(hours))
        .repartition("ip", "hour")
        .withColumn(
            "start",
            F.explode(F.sequence(first_start, last_start, F.lit(SLIDE_SECONDS))),
        )
        .filter(floor_div(start, 3_600) == F.col("hour"))
        .groupBy("ip", "hour", F.timestamp_seconds(start).alias("window_start"))
        .agg(
            *(F.sum(name).alias(name) for name in _LOAD_METRICS),
            F.bool_or("is_new").alias("is_new"),
        )
        .filter("is_new")
        .drop("hour", "is_new")
    )


def stream_rolling_client_rates(
    spark: SparkSession, source: str, *, min_requests: int = 20, **settings
) -> DataFrame:
    """Flag clients that send ``min_requests`` or more within a one-minute sliding window.

    Windows start every ten seconds of event time. Each is emitted by the batch in which it reaches
    the threshold, and later batches update its counts.
    """
    return start_rolling_client_rates(
        StreamRun(spark, source, **settings), min_requests
    ).finish()


def start_heavy_clients(run: StreamRun, min_share: float = 0.005) -> RunningJob:
    """Maintain a Misra-Gries summary of requests per client in ``client_summary``.

    The summary has ``10 / min_share`` counters. Estimates undercount by at most ``min_share / 10``
    of all requests, and the result includes every client that could reach ``min_share``.
    """
    num_counters = math.ceil(10 / min_share)
    summary = run.table("client_summary", StructType.fromDDL(_SUMMARY_SCHEMA))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        merged = _merge_summary(summary.read(), batch, num_counters)
        summary.replace(merged, batch_id, summary.partitions)

    def read_heavy_clients() -> DataFrame:
        upper_bound = F.col("request_estimate") + F.col("max_shortfall")
        is_heavy = upper_bound / F.col("total_requests") >= min_share
        return summary.read().filter(is_heavy).drop("max_shortfall")

    clients = run.requests().select("ip").dropna()
    return RunningJob(
        [run.each_batch("client_summary", clients, process_batch)], read_heavy_clients
    )


def _merge_summary(
    summary: DataFrame, clients: DataFrame, num_counters: int
) -> DataFrame:
    """Merge in a batch, keep the top counts, and subtract the largest evicted count from each."""
    estimate = F.col("request_estimate")
    incoming = clients.withColumns({"request_estimate": F.lit(1), "arrived": F.lit(1)})
    existing = summary.select("ip", estimate, F.lit(0).alias("arrived"))
    with cached(_sum_by(incoming.unionByName(existing), "ip")) as counts:
        batch_size = counts.agg(total("arrived")).first()[0]
        top_clients = counts.orderBy(estimate.desc(), "ip").take(num_counters + 1)
    decrement = (
        top_clients.pop().request_estimate if len(top_clients) > num_counters else 0
    )
    total_requests, max_shortfall = summary.select(
        "total_requests", "max_shortfall"
    ).first() or (0, 0)
    totals = (total_requests + batch_size, max_shortfall + decrement)
    rows = [(row.ip, row.request_estimate - decrement, *totals) for row in top_clients]
    return constant_table(clients.sparkSession, rows, _SUMMARY_SCHEMA)


def approx_heavy_clients(
    spark: SparkSession, source: str, *, min_share: float = 0.005, **settings
) -> DataFrame:
    """Track approximate heavy hitters in the stream without keeping a count for every client."""
    return start_heavy_clients(StreamRun(spark, source, **settings), min_share).finish()
