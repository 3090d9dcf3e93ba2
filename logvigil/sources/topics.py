"""Message topics backed by Kafka or by Parquet files.

Both backends return the columns of the ``topic_messages`` table plus ``origin``: the log file that
a message was published from, if known.
"""

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logvigil.functions.lookups import lookup_value
from logvigil.schemas import TABLE_SCHEMAS
from logvigil.session import repartition_narrow_scan
from logvigil.sources import files
from logvigil.sources.scratch import TEXT_PARQUET_OPTIONS
from logvigil.sources.tables import (
    KAFKA_SCHEME,
    collect_bounded,
    file_stream_reader,
    find_table,
    require_plain_files,
)

CONNECTOR_SETTINGS = "spark.logvigil.topic."
MAX_PARTITIONS = 65_536
MESSAGES_PER_TASK = 1_000_000

_STORED_SCHEMA = f"{TABLE_SCHEMAS['topic_messages']}, origin string"


@dataclass(frozen=True)
class Subscription:
    """Starting offsets and micro-batch size limits for a stream."""

    starting: str = "earliest"
    live: bool = False
    whole_backlog: bool = False
    files_per_batch: int | None = None
    messages_per_batch: int | None = None
    min_partitions: int | None = None

    def __post_init__(self):
        if self.starting not in ("earliest", "latest"):
            raise ValueError(
                f"starting must be 'earliest' or 'latest', not {self.starting!r}"
            )


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files. Each batch is published atomically and exactly once."""

    spark: SparkSession
    path: str

    def create(self) -> None:
        """Create the topic if missing, so consumers can subscribe before anything is published."""
        if not files.exists(self.spark, self.path):
            files.write_text(self.spark, f"{self.path}/_topic", "")

    def read(self) -> DataFrame:
        """Read all messages published so far."""
        return repartition_narrow_scan(self._scan())

    def _scan(self) -> DataFrame:
        return self.spark.read.schema(_STORED_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def subscribe(self, subscription: Subscription, state_folder: str) -> DataFrame:
        """Stream messages. The initial offsets for 'latest' are persisted in ``state_folder``."""
        reader = file_stream_reader(
            self.spark, subscription.files_per_batch, subscription.whole_backlog
        )
        messages = reader.schema(_STORED_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )
        if subscription.min_partitions:
            messages = messages.repartition(subscription.min_partitions)
        elif not subscription.live:
            messages = repartition_narrow_scan(messages, self._scan())
        if subscription.starting == "earliest":
            return messages
        last_skipped_id = lookup_value(
            F.col("partition_no"), self._first_ends(state_folder), "bigint"
        )
        return messages.filter(
            last_skipped_id.isNull() | (F.col("message_id") > last_skipped_id)
        )

    def _first_ends(self, state_folder: str) -> dict[int, int]:
        path = f"{state_folder}/skipped.json"
        if not files.exists(self.spark, path):
            max_ids = self._scan().groupBy("partition_no").max("message_id")
            max_ids = collect_bounded(max_ids, MAX_PARTITIONS, "topic partitions")
            files.write_text(self.spark, path, json.dumps(max_ids))
        return dict(json.loads(files.read_text(self.spark, path)))

    def publish(self, messages: DataFrame, batch_id: int) -> None:
        """Append a batch of ``key``, ``value`` and ``origin`` rows. Idempotent per ``batch_id``."""
        folder = self._batch_folder(batch_id)
        if files.exists(self.spark, folder):
            return
        first_id = self._next_id(batch_id - 1) if batch_id else 0
        records = messages.select(
            (F.monotonically_increasing_id() + first_id).alias("message_id"),
            F.lit(self.path.rpartition("/")[2]).alias("topic"),
            F.lit(0).alias("partition_no"),
            "key",
            "value",
            F.current_timestamp().alias("timestamp"),
            "origin",
        )
        with files.published(self.spark, folder) as staging_path:
            records.write.options(**TEXT_PARQUET_OPTIONS).parquet(staging_path)
            staged = self.spark.read.schema(_STORED_SCHEMA).parquet(
                f"{staging_path}/*.parquet"
            )
            next_id = staged.agg(F.max("message_id") + 1).first()[0] or first_id
            files.write_text(self.spark, f"{staging_path}/_next_id", str(next_id))

    def _batch_folder(self, batch_id: int) -> str:
        return f"{self.path}/batch-{batch_id:012d}"

    def _next_id(self, batch_id: int) -> int:
        return int(
            files.read_text(self.spark, f"{self._batch_folder(batch_id)}/_next_id")
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector, which provides at-least-once delivery.

    Session settings prefixed with ``CONNECTOR_SETTINGS``, e.g. for TLS, become connector options.
    """

    spark: SparkSession
    servers: str
    name: str

    def create(self) -> None:
        """No-op: topic creation is left to the broker."""

    def reader_options(self, subscription: Subscription) -> dict[str, str]:
        """Build options that size batches to the cluster and split hot partitions across tasks."""
        cluster_limit = self.spark.sparkContext.defaultParallelism * MESSAGES_PER_TASK
        default_limit = None if subscription.whole_backlog else cluster_limit
        return self._options(
            subscribe=self.name,
            includeHeaders="true",
            startingOffsets=subscription.starting,
            maxOffsetsPerTrigger=subscription.messages_per_batch or default_limit,
            maxRecordsPerPartition=MESSAGES_PER_TASK,
            minPartitions=subscription.min_partitions,
        )

    def writer_options(self) -> dict[str, str]:
        return self._options(topic=self.name)

    def _options(self, **defaults: str | int | None) -> dict[str, str]:
        overrides = {
            name.removeprefix(CONNECTOR_SETTINGS): value
            for name, value in self.spark.conf.getAll.items()
            if name.startswith(CONNECTOR_SETTINGS)
        }
        options = {"kafka.bootstrap.servers": self.servers, **defaults, **overrides}
        return {
            name: str(value) for name, value in options.items() if value is not None
        }

    def read(self) -> DataFrame:
        """Read all messages still retained by the broker."""
        options = self.reader_options(Subscription(whole_backlog=True))
        return from_kafka_records(self.spark.read.load(format="kafka", **options))

    def subscribe(self, subscription: Subscription, state_folder: str) -> DataFrame:
        """Stream messages. The initial offsets for 'latest' are persisted in the checkpoint."""
        options = self.reader_options(subscription)
        return from_kafka_records(self.spark.readStream.load(format="kafka", **options))

    def publish(self, messages: DataFrame, batch_id: int) -> None:
        """Publish a batch of ``key``, ``value`` and ``origin`` rows."""
        to_kafka_records(messages).write.save(format="kafka", **self.writer_options())


Topic = FolderTopic | KafkaTopic


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the Kafka connector's schema, with ``origin`` as a record header."""
    header = F.struct(
        F.lit("origin").alias("key"), F.col("origin").cast("binary").alias("value")
    )
    return messages.select("key", "value", F.array(header).alias("headers"))


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, with an ID that is unique across partitions."""
    origin_headers = F.filter("headers", lambda header: header["key"] == "origin")
    return records.select(
        (F.col("offset") * MAX_PARTITIONS + F.col("partition")).alias("message_id"),
        "topic",
        F.col("partition").alias("partition_no"),
        "key",
        "value",
        "timestamp",
        F.get(origin_headers, 0)["value"].cast("string").alias("origin"),
    )


def open_topic(spark: SparkSession, uri: str) -> Topic:
    """Open ``kafka://servers/topic``, a data folder's ``topic_messages``, or a topic folder."""
    if uri.startswith(KAFKA_SCHEME):
        servers, _, name = uri.removeprefix(KAFKA_SCHEME).partition("/")
        if not (servers and name):
            raise ValueError(f"expected {KAFKA_SCHEME}servers/topic, not {uri}")
        return KafkaTopic(spark, servers, name)
    table_path = find_table(spark, uri, "topic_messages")
    return FolderTopic(
        spark, table_path or require_plain_files(spark, uri, "topic_messages")
    )
