"""Shared settings, sinks, checkpoints and handles for streaming jobs."""

import hashlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import KW_ONLY, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from logvigil.models.deployed import load_detectors
from logvigil.operators.messages import to_requests
from logvigil.sources.scratch import resolve_output_folder
from logvigil.sources.tables import constant_table, load_class_names
from logvigil.sources.topics import Subscription, open_topic
from logvigil.sources.versioned import MergeableAggregation, VersionedTable

# Trigger intervals for live jobs. Binary alerts are emitted as soon as they are detected.
EVENT_INTERVAL = "5 seconds"
CLASS_ALERT_INTERVAL = "30 seconds"
TABLE_INTERVAL = "30 seconds"
IMMEDIATE_INTERVAL = "0 seconds"

_CONSOLE_MESSAGES_PER_BATCH = 10_000


@dataclass(frozen=True)
class RunningJob:
    """A handle to a started job's queries. ``result`` reads their output so far."""

    queries: list[StreamingQuery]
    result: Callable[[], DataFrame]

    def catch_up(self) -> DataFrame:
        """Block until a live job has processed all currently available input."""
        for query in self.queries:
            query.processAllAvailable()
        return self.result()

    def finish(self) -> DataFrame:
        """Block until the job terminates. If one query fails, the others are stopped."""
        active = self.queries
        with self.stopped_on_error():
            while active:
                active = [
                    query for query in active if not query.awaitTermination(timeout=1)
                ]
        return self.result()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()

    @contextmanager
    def stopped_on_error(self) -> Iterator[None]:
        """Stop all of the job's queries if the enclosed code raises or is interrupted."""
        try:
            yield
        except BaseException:
            self.stop()
            raise


@dataclass
class StreamRun:
    """The source, sink and trigger configuration of a streaming job.

    Attributes:
        source: ``kafka://servers/topic``, a topic folder or a data folder.
        output: Folder for the job's tables and checkpoints. Reusing it resumes the job.
        detectors: Data folder of the deployed detectors. Defaults to the source.
        live: Run continuously instead of stopping after the available input.
        interval: Trigger interval for a live job, overriding the job's default.
        console: Print events or alerts, in small batches, instead of appending them to a table.
        strip_protocol: Score and report paths without their protocol, to match the training data.
        starting: Start at the 'earliest' message, or after the 'latest'.
        files_per_batch: Maximum number of files per micro-batch for a folder source.
        messages_per_batch: Maximum number of Kafka messages per micro-batch.
        min_partitions: Number of tasks to distribute each micro-batch across.

    Jobs that do not support ``console`` or ``strip_protocol`` raise ValueError if it is enabled.
    """

    spark: SparkSession
    source: str
    _: KW_ONLY
    output: str | None = None
    detectors: str | None = None
    live: bool = False
    interval: str | None = None
    console: bool = False
    strip_protocol: bool = False
    starting: str = "earliest"
    files_per_batch: int | None = None
    messages_per_batch: int | None = None
    min_partitions: int | None = None

    def __post_init__(self):
        self.output = resolve_output_folder(self.spark, self.output).rstrip("/")
        self.detectors = self.detectors or self.source
        if self.console:
            self.files_per_batch = self.files_per_batch or 1
            self.messages_per_batch = (
                self.messages_per_batch or _CONSOLE_MESSAGES_PER_BATCH
            )

    def refuse(self, setting: str) -> None:
        """Raise ValueError if an unsupported setting is enabled, rather than ignoring it."""
        if getattr(self, setting):
            raise ValueError(f"{setting} does not apply to this job")

    def messages(self) -> DataFrame:
        subscription = Subscription(
            starting=self.starting,
            live=self.live,
            files_per_batch=self.files_per_batch,
            messages_per_batch=self.messages_per_batch,
            min_partitions=self.min_partitions,
        )
        topic = open_topic(self.spark, self.source)
        return topic.subscribe(subscription, f"{self.output}/checkpoints")

    def requests(self) -> DataFrame:
        return to_requests(self.messages(), self.strip_protocol)

    def scored(self, detector: str) -> DataFrame:
        """Return all requests with a deployed detector's predictions."""
        detectors = load_detectors(self.spark, self.detectors, detector)
        return detectors.score(self.requests(), detector)

    def alerts(self, detector: str) -> DataFrame:
        """Return the requests that a deployed detector classifies as anomalous."""
        return self.scored(detector).filter("prediction != 0")

    def class_names(self) -> dict[int, str]:
        return load_class_names(self.spark, self.detectors)

    def table(
        self, name: str, schema: StructType, partition: Column | None = None, **options
    ) -> VersionedTable:
        """Open a table in the output folder, forwarding ``options`` to ``VersionedTable``."""
        return VersionedTable(
            self.spark, f"{self.output}/{name}", schema, partition, **options
        )

    def checkpoint_folder(self, name: str) -> str:
        return f"{self.output}/checkpoints/{name}"

    def append(
        self, name: str, df: DataFrame, interval: str = IMMEDIATE_INTERVAL
    ) -> RunningJob:
        """Append a stream to the plain Parquet table ``name``, exactly once, or to the console."""
        if self.console:
            writer = df.writeStream.foreachBatch(
                lambda batch, _: print_rows(name, batch)
            )
            query = self._start(f"{name}_console", writer, interval)
            return RunningJob(
                [query], lambda: constant_table(self.spark, [], df.schema.toDDL())
            )
        path = f"{self.output}/{name}"
        query = self._start(
            name, df.writeStream.format("parquet").option("path", path), interval
        )
        return RunningJob(
            [query], lambda: self.spark.read.schema(df.schema).parquet(path)
        )

    def each_batch(
        self,
        name: str,
        df: DataFrame,
        batch_fn: Callable[[DataFrame, int], None],
        interval: str = TABLE_INTERVAL,
    ) -> StreamingQuery:
        """Call ``batch_fn`` with each micro-batch and its ID. The last batch may be replayed."""
        self.refuse("console")
        return self._start(name, df.writeStream.foreachBatch(batch_fn), interval)

    def upsert(
        self,
        name: str,
        df: DataFrame,
        aggregation: MergeableAggregation,
        partition: Column | None = None,
    ) -> RunningJob:
        """Maintain ``aggregation`` over all rows, however late they arrive, in a versioned table.

        The table is the only state, and each batch writes just one row per affected key.
        """
        table = self.table(name, aggregation(df).schema, partition, fold=aggregation)
        return RunningJob([self.each_batch(name, df, table.append)], table.read)

    def _start(
        self, name: str, writer: DataStreamWriter, interval: str
    ) -> StreamingQuery:
        query_name = f"{name}_{hashlib.sha256(self.output.encode()).hexdigest()[:8]}"
        if query_name in running_streams(self.spark).values():
            raise RuntimeError(f"{name} is already running for {self.output}")
        interval = self.interval or interval
        trigger = {"processingTime": interval} if self.live else {"availableNow": True}
        writer = writer.option("checkpointLocation", self.checkpoint_folder(name))
        return writer.queryName(query_name).trigger(**trigger).start()


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Temporarily cache a micro-batch for reuse. Lost partitions are recomputed from the source."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


def print_rows(prefix: str, df: DataFrame) -> None:
    """Print every row without truncation, fetching one partition at a time.

    Rows are printed as JSON lines, which also escapes a request's control characters before they
    reach the terminal.
    """
    lines = df.select(
        F.to_json(F.struct("*"), {"ignoreNullFields": "false", "timeZone": "UTC"})
    )
    for (line,) in lines.toLocalIterator():
        print(f"{prefix} {line}\n", end="", flush=True)


def running_streams(spark: SparkSession) -> dict[str, str]:
    """Return the names of the active streaming queries, keyed by query ID."""
    return {query.id: query.name for query in spark.streams.active}


def stop_stream(spark: SparkSession, name: str) -> None:
    """Stop the active streaming query with the given name."""
    for query in spark.streams.active:
        if query.name == name:
            query.stop()
            return
    raise LookupError(f"no stream named {name!r} is running")
