"""Distributed row numbers, running totals and quantiles for data too large to sort in one task."""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logvigil.functions.numbers import floor_div
from logvigil.sources.scratch import checkpoint
from logvigil.sources.tables import constant_table

_QUANTILE_BUCKETS = 16_384


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    start: int = 0,
    within: Sequence[str] = (),
) -> DataFrame:
    """Sort a DataFrame and add consecutive row numbers. The result preserves the sort order.

    Each range partition is numbered locally, then offset by the row count of the preceding
    partitions, which needs only one offset per partition. Numbering restarts for each ``within``
    group. Groups may be any size, but their keys must be low-cardinality and non-null.
    """
    partitioned = checkpoint(
        df.orderBy(*within, *order_by).withColumns(
            {
                "_block": F.spark_partition_id(),
                "_position": F.monotonically_increasing_id(),
            }
        )
    )
    keys = ["_block", *within]
    partition_stats = (
        partitioned.groupBy(*keys).agg(F.min("_position"), F.count("*")).collect()
    )
    offsets, group_counts = [], Counter()
    for partition_id, *group, first_position, row_count in sorted(partition_stats):
        offsets.append(
            (partition_id, *group, start + group_counts[tuple(group)] - first_position)
        )
        group_counts[tuple(group)] += row_count
    schema = f"{partitioned.select(keys).schema.toDDL()}, _shift bigint"
    offsets = constant_table(df.sparkSession, offsets, schema)
    row_number = (F.col("_position") + F.col("_shift")).alias(output_col)
    return partitioned.join(F.broadcast(offsets), keys).select(row_number, *df.columns)


def add_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add inclusive running sums and maxima within groups of any size.

    A window over ``group_by`` would put a whole group in one task. Instead, rows are
    range-partitioned and accumulated locally, and a group that spans partitions carries over its
    totals from the preceding ones. At most one group continues into each partition, so there are
    fewer carry-over rows than partitions and they are safe to broadcast. Summed values must not be
    null.
    """
    sums, maxima = sums or {}, maxima or {}
    # Wrap the group columns in a struct to get a null-safe join key.
    key_cols = {
        "_group": F.struct(*group_by or [F.lit(0)]),
        "_block": F.spark_partition_id(),
    }
    partitioned = checkpoint(
        df.repartitionByRange(*group_by, *order_by).withColumns(key_cols)
    )
    keys = list(key_cols)
    aggregates = {name: (F.sum, value) for name, value in sums.items()}
    aggregates |= {name: (F.max, value) for name, value in maxima.items()}

    preceding = (
        Window.partitionBy("_group")
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_expr = F.struct(
        *(agg(n).over(preceding).alias(n) for n, (agg, _) in aggregates.items())
    )
    carry_totals = (
        partitioned.groupBy(*keys)
        .agg(*(agg(value).alias(name) for name, (agg, value) in aggregates.items()))
        .select(
            *keys,
            carry_expr.alias("_carry"),
            F.count("*").over(preceding).alias("_earlier"),
        )
        .filter(F.col("_earlier") > 0)
    )

    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Hash partitioning would send several ranges to one task and leave others idle.
    repartitioned = partitioned.repartitionById(
        max(partitioned.rdd.getNumPartitions(), 1), "_block"
    )
    local_totals = repartitioned.withColumns(
        {name: agg(value).over(window) for name, (agg, value) in aggregates.items()}
    )
    carry = F.col("_carry")
    totals = {name: F.col(name) + F.coalesce(carry[name], F.lit(0)) for name in sums}
    totals |= {name: F.greatest(name, carry[name]) for name in maxima}
    joined = local_totals.join(F.broadcast(carry_totals), keys, "left")
    return joined.select(
        *df.columns, *(value.alias(name) for name, value in totals.items())
    )


def exact_quantile(df: DataFrame, value: Column, fraction: Fraction) -> int | None:
    """Return the smallest integer value with at least ``fraction`` of the values at or below it.

    Avoids sorting the data: each pass builds a histogram with a fixed number of equal-width buckets
    and narrows the search to the bucket containing the quantile.
    """
    values = df.select(value.alias("value")).dropna()
    value = F.col("value")
    count, low, high = values.agg(F.count("*"), F.min(value), F.max(value)).first()
    rank = math.ceil(fraction * count)
    while low != high:
        bucket = floor_div(value - low, (high - low) // _QUANTILE_BUCKETS + 1)
        histogram = (
            values.filter(value.between(low, high))
            .groupBy(bucket)
            .agg(F.count("*"), F.min(value), F.max(value))
        )
        for _, bucket_size, low, high in sorted(histogram.collect()):
            if rank <= bucket_size:
                break
            rank -= bucket_size
    return low
