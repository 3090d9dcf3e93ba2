"""Approximate counts and quantiles, computed from bounded-size sketches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logvigil.operators.features import filter_complete_rows
from logvigil.operators.sketches import quantile_ranks, aggregate_sketches
from logvigil.operators.vocabulary import TREE_BINS
from logvigil.schemas import NUMBER_FEATURES, TEXT_FIELDS
from logvigil.sources.labelled import read_labelled
from logvigil.sources.logs import read_records, read_timestamped_records
from logvigil.sources.scratch import resolve_output_folder, store

# 2**14 slots give a distinct-count error of about 0.8%; the quantile rank error is about 0.01%.
DISTINCT_SKETCH_BITS = 14
QUANTILE_SKETCH_SIZE = 32_768

_DAILY_CLIENTS = "daily_clients.parquet"


def approx_field_cardinalities(spark: SparkSession, source: str) -> DataFrame:
    """Estimate each text field's cardinality, and flag those too large for the tree models' bins.

    A theta sketch keeps the smallest hashes, so its estimate depends only on the set of values.
    """
    sketches = aggregate_sketches(
        read_records(spark, source),
        [],
        {
            name: F.theta_sketch_agg(F.xxhash64(name), DISTINCT_SKETCH_BITS)
            for name in TEXT_FIELDS
        },
        lambda sketch: F.theta_union_agg(sketch, DISTINCT_SKETCH_BITS),
    )
    estimate = F.theta_sketch_estimate("sketch")
    return sketches.unpivot("rows", list(TEXT_FIELDS), "field", "sketch").select(
        "field",
        F.col("rows").alias("records"),
        estimate.alias("distinct_estimate"),
        (estimate >= TREE_BINS).alias("exceeds_bins"),
    )


def approx_feature_bins(spark: SparkSession, source: str) -> DataFrame:
    """Compute each numeric feature's tree bin boundaries from approximate quantiles."""
    sketches = aggregate_sketches(
        filter_complete_rows(read_labelled(spark, source)),
        [],
        {
            name: F.kll_sketch_agg_bigint(name, QUANTILE_SKETCH_SIZE)
            for name in NUMBER_FEATURES
        },
        lambda sketch: F.kll_merge_agg_bigint(sketch, QUANTILE_SKETCH_SIZE),
    )
    bin_edges = F.kll_sketch_get_quantile_bigint("sketch", quantile_ranks(TREE_BINS))
    return (
        sketches.filter(F.col("rows") > 0)
        .unpivot([], list(NUMBER_FEATURES), "feature", "sketch")
        .select("feature", F.posexplode(bin_edges).alias("cut_no", "cut_value"))
        .withColumn("cut_no", F.col("cut_no") + 1)
    )


def approx_rolling_distinct_clients(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Estimate daily and rolling 7-day distinct clients, to reveal surges of new IP addresses.

    One small HLL sketch per day is written to ``output`` and reused by ``distinct_clients_between``.
    """
    records = read_timestamped_records(spark, source)
    daily_sketches = aggregate_sketches(
        records.withColumn("log_date", F.col("time").cast("date")),
        ["log_date"],
        {"clients": F.hll_sketch_agg("ip", DISTINCT_SKETCH_BITS)},
        F.hll_union_agg,
    )
    daily_sketches = store(
        daily_sketches, f"{resolve_output_folder(spark, output)}/{_DAILY_CLIENTS}"
    )
    is_current_day = F.col("days_ago") == 0
    return (
        daily_sketches.withColumn("days_ago", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy(F.date_add("log_date", "days_ago").alias("log_date"))
        .agg(
            F.max(F.when(is_current_day, F.col("rows"))).alias("requests"),
            F.max(F.when(is_current_day, F.hll_sketch_estimate("clients"))).alias(
                "day_clients"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("clients")).alias("week_clients"),
        )
        .dropna(subset="requests")
    )


def distinct_clients_between(
    spark: SparkSession,
    source: str,
    *,
    first_day: date = date.min,
    last_day: date = date.max,
) -> DataFrame:
    """Estimate the distinct clients in a date range, using only the stored daily sketches."""
    daily_sketches = spark.read.parquet(f"{source}/{_DAILY_CLIENTS}")
    return daily_sketches.filter(
        F.col("log_date").between(first_day.isoformat(), last_day.isoformat())
    ).agg(F.hll_sketch_estimate(F.hll_union_agg("clients")).alias("clients"))
