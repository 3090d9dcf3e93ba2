"""Gap-based interval merging and event sessionization."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logvigil.functions.numbers import floor_div

_GAPS_PER_BLOCK = 1_024


def _fold(
    spans: DataFrame, keys: Sequence[str], group_id: Column, aggs: Sequence[Column]
):
    bounds = [F.min("start").alias("start"), F.max("end").alias("end")]
    grouped = spans.withColumn("_piece", group_id).groupBy(*keys, "_piece")
    return grouped.agg(*bounds, *aggs).drop("_piece")


def _merge_adjacent_spans(
    spans: DataFrame, keys: Sequence[str], gap: Column | int, aggs: Sequence[Column]
):
    window = Window.partitionBy(*keys).orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = spans.withColumn("_opens", F.col("start") > prev_max_end + gap)
    return _fold(flagged, keys, F.count_if("_opens").over(window), aggs)


def merge_spans(
    spans: DataFrame, keys: Sequence[str], gap: Column | int, aggs: Sequence[Column]
) -> DataFrame:
    """Merge each key's intervals (integer ``start`` to ``end``) that are at most ``gap`` apart.

    ``aggs`` must be safe to reapply to their own output, such as a sum aliased to its input column.
    Intervals starting in the same bucket of width ``gap`` always merge, so they are pre-aggregated
    before the shuffle, leaving at most one row per key and bucket.
    """
    buckets = _fold(spans, keys, floor_div(F.col("start"), gap), aggs)
    return _merge_adjacent_spans(buckets, keys, gap, aggs)


def sessionize(
    events: DataFrame, keys: Sequence[str], gap: Column | int, aggs: Sequence[Column]
) -> DataFrame:
    """Group events into sessions by their integer timestamp ``tick``.

    Like ``merge_spans``, but suited to low-cardinality keys or a short gap. Each key's events are
    split into time blocks that are sessionized independently. Only sessions within ``gap`` of a
    block boundary (at most two per block) are then merged in a single window partition.
    """
    start, end = F.col("start"), F.col("end")
    block_width = F.lit(gap).cast("long") * _GAPS_PER_BLOCK
    spans = events.withColumns({"start": F.col("tick"), "end": F.col("tick")})
    buckets = _fold(spans, keys, floor_div(start, gap), aggs)
    block_keys = [*keys, "_block"]
    sessions = _merge_adjacent_spans(
        buckets.withColumn("_block", floor_div(start, block_width)),
        block_keys,
        gap,
        aggs,
    )
    is_interior = floor_div(start - gap, block_width) == floor_div(
        end + gap, block_width
    )
    rekeyed = sessions.withColumn("_block", F.when(is_interior, F.col("_block")))
    return _merge_adjacent_spans(rekeyed, block_keys, gap, aggs).drop("_block")
