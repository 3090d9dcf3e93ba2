"""Versioned Parquet tables with atomic commits.

Plain Parquet cannot be updated safely: a reader may see a partial overwrite, and a retried append
writes duplicates. Here each commit writes to a new folder and only becomes visible once a small
JSON manifest listing the table's current segments exists. Nothing is overwritten or deleted, and
commits are idempotent: an existing version is skipped. Concurrent writers are not supported.
"""

import json
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logvigil.sources import files

# Compact this many small-file segments of the same partition and level into one at the next level.
# Read and write amplification then grow only logarithmically with the number of appends.
PIECES_PER_LEVEL = 16
SMALL_FILE_BYTES = 16 * 2**20


class _Segment(NamedTuple):
    partition: str
    level: int
    folder: str
    has_small_files: bool


class MergeableAggregation(NamedTuple):
    """An aggregation that can be reapplied to its output, in SQL so a manifest can store it."""

    keys: Sequence[str]
    aggregates: Mapping[str, str]
    having: str = "true"

    def __call__(self, rows: DataFrame) -> DataFrame:
        agg_exprs = (F.expr(sql).alias(name) for name, sql in self.aggregates.items())
        return rows.groupBy(*self.keys).agg(*agg_exprs).filter(self.having)


class VersionedTable:
    """A table partitioned by ``partition``, an expression over its own columns.

    Partition values become folder names, so they must be plain words or dates and never null.

    Rows are rebalanced into well-sized files before writing. Disable ``rebalance`` when they come
    directly from a scan, whose splits are already large and cover few partitions each.
    Each file is sorted by the ``sort_by`` columns to enable data skipping when filtering on them.

    If ``fold`` is set, the table is merge-on-read: it holds that aggregation of all appended rows.
    An update writes only a delta, which is merged by key with older rows on read or compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        partition: Column | None = None,
        rebalance: bool = True,
        sort_by: Sequence[str] = (),
        fold: MergeableAggregation | None = None,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._partition = (
            F.lit("all") if partition is None else partition.cast("string")
        )
        self._rebalance = rebalance
        self._sort_by = sort_by
        self._fold = fold
        self._pieces: list[_Segment] = []
        self.version = self._latest_version()
        if self.version >= 0:
            manifest = json.loads(
                files.read_text(spark, self._listing_path(self.version))
            )
            self._schema = StructType.fromJson(manifest["schema"])
            self._pieces = [_Segment(*segment) for segment in manifest["pieces"]]
            self._fold = (
                MergeableAggregation(*manifest["fold"])
                if manifest.get("fold")
                else fold
            )
        elif schema is None:
            raise FileNotFoundError(f"{path} holds no versioned table")

    @property
    def partitions(self) -> list[str]:
        """The non-empty partitions, in sorted order."""
        return sorted({segment.partition for segment in self._pieces})

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the existing partitions ``rows`` belong to. Runs no job if the table is empty."""
        if not self._pieces:
            return []
        affected = rows.select(self._partition.alias("part")).distinct()
        return [
            row.part
            for row in affected.filter(F.col("part").isin(self.partitions)).collect()
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the given partitions, or of all. Later commits do not affect it."""
        rows = self._read(
            self._pieces if partitions is None else self._pieces_of(partitions)
        )
        return self._fold(rows) if self._fold else rows

    def append(self, rows: DataFrame, version: int) -> None:
        """Append rows, compacting any level that has reached the segment limit."""
        candidates = [
            segment for segment in self._pieces if segment.has_small_files or self._fold
        ]
        counts = Counter((segment.partition, segment.level) for segment in candidates)
        to_compact = sorted(
            s for s in candidates if counts[s.partition, s.level] >= PIECES_PER_LEVEL
        )
        if to_compact:
            rows = rows.unionByName(self._read(to_compact).hint("rebalance"))
        if self._fold:
            rows = self._fold(rows)
        self._commit(
            rows, version, to_compact, {s.partition: s.level + 1 for s in to_compact}
        )

    def replace(
        self, rows: DataFrame, version: int, partitions: Collection[str]
    ) -> None:
        """Atomically drop the contents of ``partitions`` and add ``rows``."""
        self._commit(rows, version, self._pieces_of(partitions), {})

    def overwrite(self, rows: DataFrame, version: int) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        self._commit(rows, version, [], {}, displaces=True)

    def merge(
        self,
        updates: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        version: int,
    ) -> None:
        """Upsert by applying ``merge_fn`` to the updates and their partitions' existing rows."""
        affected = self.partitions_of(updates)
        self.replace(
            merge_fn(updates.unionByName(self.read(affected))), version, affected
        )

    def unused_folders(self) -> list[str]:
        """List the folders of superseded or failed commits, which a retention policy may remove."""
        referenced = {segment.folder for segment in self._pieces}
        return [
            f"{self._path}/data/{folder}"
            for folder in files.list_names(self._spark, f"{self._path}/data")
            if folder not in referenced
            and int(folder.partition("-")[0]) <= self.version
        ]

    def _listing_path(self, version: int) -> str:
        return f"{self._path}/versions/{version:012d}.json"

    def _latest_version(self) -> int:
        """Find the latest version by binary search, since a stream creates too many to list."""

        def is_missing(version: int) -> bool:
            return not files.exists(self._spark, self._listing_path(version))

        upper_bound = 0
        while not is_missing(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return bisect_left(range(upper_bound), True, key=is_missing) - 1

    def _pieces_of(self, partitions: Collection[str]) -> list[_Segment]:
        return [segment for segment in self._pieces if segment.partition in partitions]

    def _read(self, pieces: Sequence[_Segment]) -> DataFrame:
        if not pieces:
            nulls = (
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self._schema
            )
            return self._spark.range(1).select(*nulls).limit(0)
        paths = (f"{self._path}/data/{s.folder}/part={s.partition}" for s in pieces)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _commit(
        self,
        rows: DataFrame,
        version: int,
        dropped: Sequence[_Segment],
        levels: Mapping[str, int],
        displaces: bool = False,
    ) -> None:
        if version <= self.version:
            return
        if version > self.version + 1:
            raise ValueError(f"{self._path} lacks the versions before {version}")
        folder = f"{version:012d}-{uuid.uuid4().hex}"
        target = f"{self._path}/data/{folder}"
        rows = rows.select(
            *(F.col(field.name).cast(field.dataType) for field in self._schema)
        )
        rows = rows.withColumn("part", self._partition)
        if self._rebalance:
            rows = rows.hint("rebalance", "part")
        if self._sort_by:
            rows = rows.sortWithinPartitions("part", *self._sort_by)
        rows.write.partitionBy("part").parquet(target)

        segments = sorted(set(self._pieces).difference(dropped))
        for name in files.list_names(self._spark, target):
            partition = name.removeprefix("part=")
            if displaces:
                segments = [
                    segment for segment in segments if segment.partition != partition
                ]
            is_small = (
                files.mean_file_size(self._spark, f"{target}/{name}") < SMALL_FILE_BYTES
            )
            segments.append(
                _Segment(partition, levels.get(partition, 0), folder, is_small)
            )
        manifest = {
            "schema": self._schema.jsonValue(),
            "fold": self._fold,
            "pieces": segments,
        }
        files.write_text(self._spark, self._listing_path(version), json.dumps(manifest))
        self._pieces, self.version = segments, version


def read_versioned_table(spark: SparkSession, source: str) -> DataFrame:
    """Read the current version of a table that one of the jobs maintains."""
    return VersionedTable(spark, source).read()
