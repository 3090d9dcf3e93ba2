"""Aggregate mergeable sketches across a large number of input partitions."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logvigil.functions.numbers import total

_MERGE_SHARDS = 256


def aggregate_sketches(
    df: DataFrame,
    keys: Sequence[str],
    sketches: Mapping[str, Column],
    merge: Callable[[Column], Column],
) -> DataFrame:
    """Aggregate ``sketches`` per key, with the exact row count in the ``rows`` column.

    Each input partition produces its own sketch. These are merged in two stages so that no single
    task has to fetch them all.
    """
    shard = F.pmod(F.spark_partition_id(), F.lit(_MERGE_SHARDS))
    partial_aggs = (
        df.withColumn("_shard", shard)
        .groupBy(*keys, "_shard")
        .agg(
            F.count("*").alias("rows"),
            *(agg.alias(name) for name, agg in sketches.items()),
        )
    )
    merge_exprs = (merge(F.col(name)).alias(name) for name in sketches)
    return partial_aggs.groupBy(*keys).agg(total("rows").alias("rows"), *merge_exprs)


def quantile_ranks(num_quantiles: int) -> Column:
    """Return a literal array of ranks that split a distribution into equal-frequency bins."""
    ranks = ", ".join(f"{i / num_quantiles}D" for i in range(1, num_quantiles))
    return F.expr(f"array({ranks})")
