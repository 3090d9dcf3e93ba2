"""Counts over the recent past of each request."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logvigil.anomalies import FIRST_ERROR_STATUS
from logvigil.functions.numbers import floor_div
from logvigil.functions.times import HOUR, MILLISECOND, MINUTE, epoch_micros
from logvigil.operators.joins import salted_join_from_counts
from logvigil.operators.ordering import add_running_totals
from logvigil.sources.scratch import store

# What each rate counts, and over how long.
_SITE_RATES = {"site_requests_60s": ("requests", MINUTE)}
_CLIENT_RATES = {
    "client_requests_60s": ("requests", MINUTE),
    "client_errors_60s": ("errors", MINUTE),
    "client_requests_1h": ("requests", HOUR),
}

_SPANS_PER_BLOCK = 2


def add_rolling_sums(
    ticks: DataFrame, keys: Sequence[str], sums: Mapping[str, tuple[str, int]]
) -> DataFrame:
    """Add sums over trailing spans to rows that are unique in ``keys`` and the integer ``tick``.

    ``sums`` maps a new column to the column to add up and the span, which reaches from just after
    ``tick - span`` up to ``tick``.

    Time is cut into blocks, and the end of each block is copied into the next. A window therefore
    holds no more ticks than the clock can tell apart in three spans, however busy its key is.
    """
    tick = F.col("tick")
    reach = max(span for _, span in sums.values())
    width = reach * _SPANS_PER_BLOCK
    own_block = floor_div(tick, width)
    blocks = F.array_distinct(F.array(own_block, floor_div(tick + reach, width)))
    in_block = Window.partitionBy(*keys, "_block").orderBy(tick)

    # A sliding frame is added up afresh for each row; two growing frames take one pass.
    def up_to(column: str, offset: int):
        frame = in_block.rangeBetween(Window.unboundedPreceding, offset)
        return F.coalesce(F.sum(column).over(frame), F.lit(0))

    added = {
        name: up_to(column, 0) - up_to(column, -span)
        for name, (column, span) in sums.items()
    }
    padded = ticks.withColumn("_block", F.explode(blocks))
    return padded.withColumns(added).filter(F.col("_block") == own_block).drop("_block")


def add_long_rolling_sums(
    ticks: DataFrame, keys: Sequence[str], sums: Mapping[str, tuple[str, int]]
) -> DataFrame:
    """As ``trailing_sums``, for spans of very many ticks; also adds the key's ``previous_tick``.

    A value enters a running total at its tick and leaves it again a span later. Running totals are
    taken over even ranges, so a busy key is spread over as many tasks as it needs.
    """
    tick, delay = F.col("tick"), F.col("_delay")
    # One tick after a row, it becomes the previous one of those that follow.
    delays = sorted({0, 1, *(span for _, span in sums.values())})
    events = ticks.withColumn("_delay", F.explode(F.lit(delays))).withColumn(
        "_at", tick + delay
    )
    changes = {
        name: F.when(delay == 0, F.col(column))
        .when(delay == span, -F.col(column))
        .otherwise(0)
        for name, (column, span) in sums.items()
    }
    past = {"previous_tick": F.when(delay == 1, tick)}
    totals = add_running_totals(events, keys, ["_at", delay.desc()], changes, past)
    return totals.filter(delay == 0).drop("_delay", "_at")


def with_request_rates(
    rows: DataFrame, traffic: DataFrame, with_gap: bool = True
) -> DataFrame:
    """Give ``rows``, which are part of ``traffic``, the site's and their client's recent counts.

    Requests are first folded to one row per distinct time, so a flood weighs no more than the time
    it lasts. Rows without a time are dropped; those without an address get null client counts.
    """

    def ticked(requests: DataFrame) -> DataFrame:
        return requests.filter(F.isnotnull("time")).withColumn(
            "tick", epoch_micros(F.col("time"))
        )

    errors = F.count_if(F.col("status") >= FIRST_ERROR_STATUS).alias("errors")
    ticks = store(
        ticked(traffic)
        .groupBy("ip", "tick")
        .agg(F.count("*").alias("requests"), errors)
    )
    site = ticks.groupBy("tick").agg(F.sum("requests").alias("requests"))
    site = add_rolling_sums(site, [], _SITE_RATES).drop("requests")
    gap = floor_div(F.col("tick") - F.col("previous_tick"), MILLISECOND).alias(
        "client_gap_ms"
    )
    clients = add_long_rolling_sums(
        ticks.filter(F.isnotnull("ip")), ["ip"], _CLIENT_RATES
    )
    clients = clients.select("ip", "tick", *_CLIENT_RATES, *([gap] if with_gap else []))

    counts = ticks.withColumnRenamed("requests", "count")
    with_site = salted_join_from_counts(ticked(rows), site, ["tick"], "left", counts)
    return salted_join_from_counts(
        with_site, clients, ["ip", "tick"], "left", counts
    ).drop("tick")
