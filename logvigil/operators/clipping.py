"""Iterative sigma clipping of unusually large response sizes for each path."""

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logvigil.functions.numbers import wide
from logvigil.operators.joins import lookup_join, estimate_table_bytes
from logvigil.sources.scratch import store

DEVIATIONS = 3

# Up to this rank, Spark applies the window group limit to each partition before the shuffle.
LARGEST_SIZES = 1_000


def clip_sizes(
    responses: DataFrame, min_requests: int, top_n: int = LARGEST_SIZES
) -> DataFrame:
    """Per ``path``, drop sizes over three standard deviations above the mean until convergence.

    Only the upper tail is clipped, so the iterations need only a path's totals and its ``top_n``
    largest distinct sizes. If all of those are removed, another pass processes the remaining
    sizes, so no task has to hold all of a path's data.
    """
    histogram = store(
        responses.groupBy("path", "size").agg(F.count("*").alias("repeats"))
    )
    stats = _summarise_histogram(histogram, top_n).where(F.col("kept") >= min_requests)
    stats = store(stats.withColumns({"requests": F.col("kept"), "rounds": F.lit(0)}))
    mean = F.col("total").cast("double") / F.col("kept")
    size_cols = [mean.alias("mean_size"), F.array_max("sizes").alias("max_size")]
    converged = stats.where(_is_safely_within_limit(mean)).select(
        "path", "requests", "kept", "rounds", *size_cols
    )
    stats = stats.where(~_is_safely_within_limit(mean))
    while True:
        result_col = _make_clipping_udf()(
            F.struct(*stats.drop("path", "requests").columns)
        )
        results = store(stats.select("path", "requests", F.inline(F.array(result_col))))
        converged = converged.union(
            results.where("is_settled").select(converged.columns)
        )
        pending = results.where("NOT is_settled").drop(
            "is_settled", "kept", "mean_size"
        )
        if pending.isEmpty():
            removed = (F.col("requests") - F.col("kept")).alias("removed")
            return converged.select(
                "path", "requests", removed, "rounds", "mean_size", "max_size"
            )
        joined = lookup_join(
            histogram, pending, ["path"], size=estimate_table_bytes(pending)
        )
        histogram = store(joined.where("size <= max_size").select(*histogram.columns))
        stats = _summarise_histogram(histogram, top_n).join(pending, "path")


def _is_safely_within_limit(mean: Column) -> Column:
    """Check that a path's maximum size is within the limit, with a floating-point error margin."""
    weights = {"high_high": 2.0**64, "high_low": 2.0**33, "low_low": 1.0}
    mean_square = sum(
        F.col(name).cast("double") * w for name, w in weights.items()
    ) / F.col("kept")
    variance_lower_bound = mean_square * (1 - 1e-9) - mean**2
    is_within_limit = (
        F.array_max("sizes") - mean
    ) ** 2 < DEVIATIONS**2 * variance_lower_bound
    return is_within_limit | (F.col("repeats")[0] == F.col("kept"))


def _summarise_histogram(histogram: DataFrame, top_n: int) -> DataFrame:
    def weighted_sum(*factors: Column) -> Column:
        return F.sum(math.prod(factors, start=wide(F.col("repeats"))))

    # Squared 64-bit sizes overflow a decimal, so sum the products of their 32-bit halves instead.
    high = F.shiftright("size", 32)
    low = F.col("size").bitwiseAND(2**32 - 1)
    totals = histogram.groupBy("path").agg(
        F.sum("repeats").alias("kept"),
        weighted_sum(F.col("size")).alias("total"),
        weighted_sum(high, high).alias("high_high"),
        weighted_sum(high, low).alias("high_low"),
        weighted_sum(low, low).alias("low_low"),
    )
    rank = F.row_number().over(Window.partitionBy("path").orderBy(F.desc("size")))
    top_sizes = (
        histogram.withColumn("rank", rank)
        .where(F.col("rank") <= top_n)
        .groupBy("path")
        .agg(F.sort_array(F.collect_list(F.struct("size", "repeats"))).alias("top"))
        .select(
            "path",
            F.col("top.size").alias("sizes"),
            F.col("top.repeats").alias("repeats"),
        )
    )
    return totals.join(top_sizes, "path")


def _make_clipping_udf():
    """Build the clipping UDF. Arbitrary-precision integers ensure a size at the limit is kept."""

    def clip_path(stats) -> tuple:
        count = int(stats.kept)
        total = int(stats.total)
        iterations = stats.rounds
        sum_sq = (
            (int(stats.high_high) << 64)
            + (int(stats.high_low) << 33)
            + int(stats.low_low)
        )
        sizes = stats.sizes.tolist()
        frequencies = stats.repeats.tolist()
        while sizes:
            limit = (
                total + math.isqrt(DEVIATIONS**2 * (count * sum_sq - total**2))
            ) // count
            if sizes[-1] <= limit:
                return True, count, iterations, total / count, sizes[-1]
            iterations += 1
            while sizes and sizes[-1] > limit:
                size, frequency = sizes.pop(), frequencies.pop()
                count -= frequency
                total -= frequency * size
                sum_sq -= frequency * size**2
        return False, count, iterations, math.nan, limit

    columns = ["is_settled", "kept", "rounds", "mean_size", "max_size"]

    @F.pandas_udf(
        "is_settled boolean, kept bigint, rounds int, mean_size double, max_size bigint"
    )
    def clip_batch(batch: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(map(clip_path, batch.itertuples()), columns=columns)

    return clip_batch
