"""Decode the message stream into text, flat events and requests; validate and deduplicate it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logvigil.functions.numbers import parse_integer
from logvigil.functions.payloads import decode_utf8
from logvigil.functions.times import parse_event_time, utc_date
from logvigil.operators.joins import lookup_join
from logvigil.operators.messages import (
    decode_json,
    decode_key_value,
    flatten_events,
    to_requests,
    with_event_watermark,
)
from logvigil.schemas import REQUEST_FIELDS
from logvigil.streaming.history import StreamHistory
from logvigil.streaming.runs import (
    IMMEDIATE_INTERVAL,
    EVENT_INTERVAL,
    RunningJob,
    StreamRun,
    cached,
)

REJECTED_OUTCOMES = ("not_object", "bad_time")

_WIRE_TEXTS = ("ip_address", "request_type", "request_arg", "referrer", "user_agent")


def start_topic_snapshot(run: StreamRun, view: str = "topic_snapshot") -> RunningJob:
    """Maintain the temp view ``view`` over all messages received so far.

    Spark's memory sink would collect them on the driver; this view is backed by a stored table.
    """
    run.refuse("strip_protocol")
    messages = decode_key_value(run.messages())
    table = run.table("snapshot", messages.schema, rebalance=False)
    table.read().createOrReplaceTempView(view)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        table.append(batch, batch_id)
        table.read().createOrReplaceTempView(view)

    query = run.each_batch("snapshot", messages, process_batch, IMMEDIATE_INTERVAL)
    return RunningJob([query], lambda: run.spark.table(view))


def stream_topic_snapshot(
    spark: SparkSession, source: str, *, view: str = "topic_snapshot", **settings
) -> DataFrame:
    """Expose the raw messages, decoded to text, as a view that SQL can query while the job runs."""
    return start_topic_snapshot(StreamRun(spark, source, **settings), view).finish()


def start_event_feed(run: StreamRun) -> RunningJob:
    """Append one flat event per message to ``events``."""
    run.refuse("strip_protocol")
    return run.append("events", flatten_events(run.messages()), EVENT_INTERVAL)


def stream_event_feed(spark: SparkSession, source: str, **settings) -> DataFrame:
    """Decode JSON messages against the declared schema into a feed of flat events.

    Every message produces an event, with null fields if it is malformed. All fields except the size
    remain strings.
    """
    return (
        start_event_feed(StreamRun(spark, source, **settings))
        .finish()
        .drop("partition_no")
    )


def start_normalised_requests(run: StreamRun) -> RunningJob:
    """Append messages with a valid event time to ``requests``, including late arrivals."""
    requests = with_event_watermark(run.requests())
    return run.append("requests", requests.select("message_id", *REQUEST_FIELDS))


def stream_normalised_requests(
    spark: SparkSession, source: str, **settings
) -> DataFrame:
    """Parse messages into typed, timestamped rows with the training table's column names.

    Messages without a valid event time are dropped, and an invalid status or size defaults to 0.
    Late and replayed messages are kept.
    """
    return start_normalised_requests(StreamRun(spark, source, **settings)).finish()


def start_request_deduplication(run: StreamRun) -> RunningJob:
    """Append the first occurrence of each request to ``unique_requests``.

    Duplicates may arrive arbitrarily far apart, so a state store could never evict a key, and it
    would route all duplicates of a message to one task. Instead, each batch is deduplicated and
    then checked against the stored digests. Duplicates share an event time, so only the batch's
    time ranges are read.
    """
    messages = run.messages().select("key", "value")
    history = StreamHistory(
        run, "unique_requests", _with_digest(messages).schema, "unix_time"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(_with_digest(batch.distinct(), run.strip_protocol)) as requests:
            stored = history.during(requests)
            history.table.append(
                requests if stored is None else _filter_new_requests(requests, stored),
                batch_id,
            )

    query = run.each_batch(
        "unique_requests", messages, process_batch, IMMEDIATE_INTERVAL
    )
    return RunningJob([query], lambda: history.table.read().drop("digest"))


def _filter_new_requests(requests: DataFrame, stored: DataFrame) -> DataFrame:
    """Drop already stored requests. The semi-join avoids shuffling the much larger history."""
    duplicates = lookup_join(
        stored.select("digest"), requests.select("digest"), ["digest"], "semi"
    )
    return lookup_join(requests, duplicates, ["digest"], "anti")


def _with_digest(messages: DataFrame, strip_protocol: bool = False) -> DataFrame:
    key = F.coalesce(F.hex("key"), F.lit("none"))
    digest = F.unhex(
        F.sha2(F.concat(F.concat(key, F.lit(":")).cast("binary"), "value"), 256)
    )
    return to_requests(messages, strip_protocol).select(
        digest.alias("digest"),
        decode_utf8(F.col("key")).alias("event_key"),
        *REQUEST_FIELDS
    )


def stream_drop_replays(spark: SparkSession, source: str, **settings) -> DataFrame:
    """Remove duplicate requests caused by publisher retries and file replays.

    Messages are duplicates if both their key bytes and their value bytes are equal.
    """
    return start_request_deduplication(StreamRun(spark, source, **settings)).finish()


def start_quality_audit(run: StreamRun) -> RunningJob:
    """Maintain daily ``outcome_counts`` and quarantine invalid input in ``rejected_messages``."""
    run.refuse("strip_protocol")
    is_rejected = F.col("outcome").isin(*REJECTED_OUTCOMES)
    classified = (
        decode_json(run.messages())
        .withColumns(
            {"outcome": _classify_outcome(), "broker_date": utc_date("timestamp")}
        )
        .withColumns(
            {name: F.when(is_rejected, F.col(name)) for name in ("key", "value")}
        )
        .select(
            "broker_date",
            "outcome",
            "message_id",
            "partition_no",
            "timestamp",
            "key",
            "value",
        )
    )
    outcome_counts = _merge_outcome_counts(_to_outcome_counts(classified))
    rejected_table = run.table(
        "rejected_messages", classified.schema, F.col("broker_date")
    )
    counts_table = run.table("outcome_counts", outcome_counts.schema)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            rejected_table.append(batch.filter(is_rejected), batch_id)
            counts_table.merge(
                _to_outcome_counts(batch), _merge_outcome_counts, batch_id
            )

    return RunningJob(
        [run.each_batch("quality_audit", classified, process_batch)], counts_table.read
    )


def _classify_outcome() -> Column:
    return (
        F.when(~F.col("is_object"), "not_object")
        .when(parse_event_time(F.col("date_time")).isNull(), "bad_time")
        .when(parse_integer(F.col("status_code")).isNull(), "status_defaulted")
        .when(parse_integer(F.col("response_size")).isNull(), "size_defaulted")
        .when(F.greatest(*map(F.isnull, _WIRE_TEXTS)), "missing_text")
        .otherwise("clean")
    )


def _to_outcome_counts(classified: DataFrame) -> DataFrame:
    first_id = F.col("message_id").alias("first_message_id")
    return classified.select(
        "broker_date", "outcome", F.lit(1).alias("messages"), first_id
    )


def _merge_outcome_counts(tallies: DataFrame) -> DataFrame:
    return tallies.groupBy("broker_date", "outcome").agg(
        F.sum("messages").alias("messages"),
        F.min("first_message_id").alias("first_message_id"),
    )


def message_quality_audit(spark: SparkSession, source: str, **settings) -> DataFrame:
    """Count by day the messages that scoring would drop or silently repair; quarantine the former.

    Each message is assigned the first matching outcome: 'not_object', 'bad_time',
    'status_defaulted', 'size_defaulted', 'missing_text' or 'clean'.
    """
    return start_quality_audit(StreamRun(spark, source, **settings)).finish()
