"""Rule-based detection of known anomaly types in raw logs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logvigil.anomalies import (
    ADMIN_PATH,
    ADMIN_STATUSES,
    BURSTS,
    NORMAL_CATEGORY,
    SPIKE_MAX_SIZE,
    SPIKE_STATUSES,
)
from logvigil.functions.log_lines import is_url
from logvigil.functions.numbers import floor_div, wide
from logvigil.functions.times import (
    MINUTE,
    SECOND,
    to_epoch_units,
    epoch_to_timestamp_ntz,
)
from logvigil.operators.joins import lookup_join
from logvigil.operators.parsing import parse_records
from logvigil.operators.rates import add_rolling_sums
from logvigil.operators.reshape import compute_once, unpivot_fields
from logvigil.sources.labelled import read_labelled
from logvigil.sources.logs import read_numbered_lines, read_timestamped_records
from logvigil.sources.scratch import checkpoint, store


def detect_traffic_floods(
    spark: SparkSession, source: str, *, min_requests: int = 30, factor: int = 3
) -> DataFrame:
    """Find minutes with over ``factor`` times the previous hour's request rate, and their top path.

    IP addresses and paths are aggregated only for the minutes flagged as floods.
    """
    records = read_timestamped_records(spark, source)
    records = store(
        records.select(
            to_epoch_units(F.col("time"), MINUTE).alias("tick"), "ip", "path"
        )
    )
    requests = F.col("requests")
    previous_hour = F.col("previous_hour")
    minute_counts = records.groupBy("tick").agg(F.count("*").alias("requests"))
    floods = (
        add_rolling_sums(minute_counts, [], {"last_61_minutes": ("requests", 61)})
        .select(
            "tick",
            requests,
            (F.col("last_61_minutes") - requests).alias("previous_hour"),
        )
        .filter((requests >= min_requests) & (60 * requests > factor * previous_hour))
    )
    term_counts = (
        unpivot_fields(
            lookup_join(records, floods, ["tick"]), ["ip", "path"], floods.columns
        )
        .groupBy(*floods.columns, "field", "term")
        .count()
    )
    is_path = F.col("field") == "path"
    top_path = F.min(F.when(is_path, F.struct(-F.col("count"), "term")))
    minute_start = epoch_to_timestamp_ntz(F.col("tick"), MINUTE).alias("minute_start")
    return term_counts.groupBy(minute_start, requests, previous_hour).agg(
        F.count_if(~is_path).alias("client_count"),
        top_path["term"].alias("top_path"),
        F.max(F.when(is_path, F.col("count"))).alias("top_path_requests"),
    )


def detect_error_spikes(
    spark: SparkSession, source: str, *, min_errors: int = 5, factor: int = 5
) -> DataFrame:
    """Find ten-minute windows whose small-error rate exceeds ``factor`` times the overall rate.

    A small error is a redirect or error status with a response of at most 200 bytes. A window needs
    at least ``min_errors`` of them, to avoid false positives in low-traffic periods.
    """
    window_size = 10 * MINUTE
    is_small_error = F.col("status").isin(*SPIKE_STATUSES) & (
        F.col("size") <= SPIKE_MAX_SIZE
    )
    window_counts = checkpoint(
        read_timestamped_records(spark, source)
        .groupBy(
            epoch_to_timestamp_ntz(
                to_epoch_units(F.col("time"), window_size), window_size
            ).alias("window_start"),
            F.when(is_small_error, F.col("ip")).alias("erring_ip"),
        )
        .count()
        .groupBy("window_start")
        .agg(
            F.sum("count").alias("requests"),
            F.sum(F.nvl2("erring_ip", "count", F.lit(0))).alias("small_errors"),
            F.count("erring_ip").alias("client_count"),
        )
    )
    errors = F.col("small_errors")
    requests = F.col("requests")
    total_errors, total_requests = window_counts.agg(
        F.sum(errors), F.sum(requests)
    ).first()
    exceeds_threshold = (
        wide(errors) * total_requests > wide(requests) * total_errors * factor
    )
    spikes = window_counts.filter((errors >= min_errors) & exceeds_threshold)
    return spikes.withColumn("error_share", errors / requests)


def detect_slow_bursts(spark: SparkSession, source: str) -> DataFrame:
    """Find clients with a long run of requests spaced one to ten minutes apart.

    Two timestamps in the same minute are too close to be consecutive in a run, so only each
    minute's first and last matter. This limits the window sort to two rows per client per minute,
    regardless of request volume.
    """
    burst = BURSTS["slow_burst"]
    min_gap, max_gap = burst.gap
    records = read_timestamped_records(spark, source)
    records = store(
        records.select(
            "ip", to_epoch_units(F.col("time"), SECOND).alias("tick"), "path"
        )
    )

    epoch_seconds = F.col("tick")
    client_window = Window.partitionBy("ip").orderBy("tick")
    continues_run = (epoch_seconds - F.lag(epoch_seconds).over(client_window)).between(
        min_gap, max_gap
    )
    run_timestamps = (
        records.groupBy("ip", floor_div(epoch_seconds, min_gap))
        .agg(
            F.array_distinct(F.array(F.min(epoch_seconds), F.max(epoch_seconds))).alias(
                "ticks"
            )
        )
        .select("ip", F.explode("ticks").alias("tick"))
        .withColumn("opens_run", ~continues_run)
        .withColumn("run", F.count_if("opens_run").over(client_window))
        .withColumn(
            "distinct_times", F.count("*").over(Window.partitionBy("ip", "run"))
        )
        .filter(F.col("distinct_times") >= burst.steps[0])
        .drop("opens_run")
    )
    return (
        lookup_join(records, run_timestamps, ["ip", "tick"])
        .groupBy("ip", "run")
        .agg(
            epoch_to_timestamp_ntz(F.min(epoch_seconds), SECOND).alias("start_time"),
            epoch_to_timestamp_ntz(F.max(epoch_seconds), SECOND).alias("end_time"),
            F.max("distinct_times").alias("distinct_times"),
            F.count("*").alias("requests"),
            F.count_distinct("path").alias("path_count"),
        )
        .drop("run")
    )


def detect_size_anomalies(
    spark: SparkSession, source: str, *, training: str | None = None
) -> DataFrame:
    """Find responses larger than the maximum size labelled normal in the training table."""
    is_normal = (F.col("anomalous") == 0) & (F.col("category") == NORMAL_CATEGORY)
    normal_rows = read_labelled(spark, training or source).filter(is_normal)
    max_size = normal_rows.agg(F.max("size")).first()[0]
    normal_max = F.lit(max_size).cast("long")
    size = F.col("size")
    return (
        parse_records(read_numbered_lines(spark, source))
        .filter(size > normal_max)
        .select("line_id", "ip", "time", "path", "size", normal_max.alias("normal_max"))
        .withColumn("ratio", F.when(normal_max > 0, F.try_divide(size, normal_max)))
    )


def detect_cross_field_requests(spark: SparkSession, source: str) -> DataFrame:
    """Find requests whose referrer and user agent look swapped, or that access the admin path."""
    indicators = {
        "agent_is_link": is_url(F.col("user_agent")),
        "referrer_is_odd": ~is_url(F.col("referrer"))
        & ~F.col("referrer").isin("", "-"),
        "admin_reached": (F.col("path") == ADMIN_PATH)
        & F.col("status").isin(*ADMIN_STATUSES),
    }
    records = compute_once(
        parse_records(read_numbered_lines(spark, source)), **indicators
    )
    flagged_records = records.filter(" OR ".join(indicators))
    return flagged_records.select(
        "line_id", "ip", "time", "path", "status", *indicators
    )
