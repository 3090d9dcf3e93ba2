"""Persisted stream history, optimised for time-range lookups around incoming rows."""

from collections.abc import Sequence
from functools import reduce
from heapq import nlargest
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logvigil.functions.numbers import floor_div
from logvigil.functions.times import epoch_to_date
from logvigil.operators.joins import lookup_join
from logvigil.streaming.runs import StreamRun

# Maximum number of time ranges in a scan filter. Beyond this, the smallest gaps are scanned too.
MAX_STRETCHES = 32

_TIME_BUCKET_SECONDS = 600


class StreamHistory:
    """A stream's rows, sorted by the epoch column ``seconds`` and partitioned by its date.

    Rows may arrive arbitrarily late, so a state store could never evict them. Here partition
    pruning limits a batch to the relevant dates, and Parquet statistics skip all but the minutes
    around its rows. Read cost thus scales with the batch's time span, not with the partition size.
    """

    def __init__(
        self,
        run: StreamRun,
        name: str,
        schema: StructType,
        seconds: str,
        rebalance: bool = True,
    ):
        self._seconds = seconds
        date = epoch_to_date(F.col(seconds))
        self.table = run.table(
            name, schema, date, rebalance=rebalance, sort_by=[seconds]
        )

    def during(self, batch: DataFrame, reach: int = 0) -> DataFrame | None:
        """Return a superset of the stored rows within ``reach`` seconds of any row in ``batch``.

        Return None if nothing is stored for those dates. ``reach`` must be well under a day.
        """
        stored_dates = self.table.partitions
        if not stored_dates:
            return None
        time_col = F.col(self._seconds)
        start = F.min(time_col) - reach
        end = F.max(time_col) + reach
        dates = F.array(epoch_to_date(start), epoch_to_date(end)).cast("array<string>")
        # Collects at most one row per time bucket of the stored dates, regardless of batch size.
        buckets = (
            batch.groupBy(floor_div(time_col, _TIME_BUCKET_SECONDS))
            .agg(start.alias("first"), end.alias("last"), dates.alias("days"))
            .filter(F.arrays_overlap("days", F.lit(stored_dates)))
            .collect()
        )
        if not buckets:
            return None
        spans = coalesce_spans(
            [(bucket.first, bucket.last) for bucket in buckets], MAX_STRETCHES
        )
        stored = self.table.read({date for bucket in buckets for date in bucket.days})
        return stored.filter(reduce(or_, (time_col.between(*span) for span in spans)))

    def of_same_clients(self, batch: DataFrame, reach: int) -> DataFrame:
        """Return the stored rows within ``reach`` seconds of a batch row with the same ``ip``.

        Rows are matched by time bucket, so some outside that range may be included.
        """
        stored = self.during(batch, reach)
        if stored is None:
            return self.table.read([])
        bucket = floor_div(F.col(self._seconds), reach)
        join_keys = batch.select(
            "ip", F.explode(F.array(bucket - 1, bucket, bucket + 1)).alias("_cell")
        )
        matched = lookup_join(
            stored.withColumn("_cell", bucket),
            join_keys.distinct(),
            join_keys.columns,
            "semi",
        )
        return matched.drop("_cell")


def coalesce_spans(
    spans: Sequence[tuple[int, int]], max_spans: int
) -> list[tuple[int, int]]:
    """Merge spans into at most ``max_spans``, keeping the widest gaps. Spans must not be nested."""
    starts, ends = zip(*sorted(spans), strict=True)
    gaps = [
        (end, start)
        for end, start in zip(ends, starts[1:], strict=False)
        if start > end
    ]
    widest_gaps = sorted(nlargest(max_spans - 1, gaps, key=lambda gap: gap[1] - gap[0]))
    bounds = [starts[0], *(bound for gap in widest_gaps for bound in gap), ends[-1]]
    return list(zip(bounds[::2], bounds[1::2], strict=True))
