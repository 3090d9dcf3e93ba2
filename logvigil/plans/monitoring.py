"""Monitoring live traffic for late data, feature drift and training-serving skew."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logvigil.functions.log_lines import LOG_OFFSET_SECONDS, bare_path
from logvigil.functions.times import DAY, SECOND, to_epoch_units, utc_date
from logvigil.models.deployed import load_detectors
from logvigil.models.saved_forest import BINARY, MULTICLASS, WhatIf
from logvigil.operators.joins import with_join_hint, lookup_join, estimate_table_bytes
from logvigil.operators.messages import ALLOWED_DELAY_SECONDS, to_requests
from logvigil.operators.metrics import count_prediction_changes
from logvigil.operators.ordering import add_running_totals
from logvigil.operators.reshape import fill_missing_fields, unpivot_fields
from logvigil.schemas import PROFILE_FIELDS, TEXT_FIELDS
from logvigil.sources.labelled import read_labelled, with_label_arrival_time
from logvigil.sources.scratch import checkpoint
from logvigil.sources.tables import read_side_table
from logvigil.sources.topics import open_topic


def _read_requests(
    spark: SparkSession, source: str, strip_protocol: bool = False
) -> DataFrame:
    return to_requests(open_topic(spark, source).read(), strip_protocol)


def late_message_audit(spark: SparkSession, source: str) -> DataFrame:
    """Measure, per partition, how far requests lag behind the running maximum event time."""
    event_time = F.col("unix_time")
    messages = checkpoint(
        _read_requests(spark, source).select("partition_no", "message_id", event_time)
    )
    with_running_max = add_running_totals(
        messages, ["partition_no"], ["message_id"], maxima={"latest": event_time}
    )
    lag = F.col("latest") - event_time
    return with_running_max.groupBy("partition_no").agg(
        F.count("*").alias("requests"),
        F.count_if(lag > 0).alias("out_of_order"),
        F.count_if(lag > ALLOWED_DELAY_SECONDS).alias("late_10s"),
        F.count_if(lag > 3_600).alias("late_1h"),
        F.max(lag).alias("max_lag_s"),
    )


def unseen_value_rates(
    spark: SparkSession, source: str, *, detectors: str | None = None
) -> DataFrame:
    """Compute daily out-of-vocabulary rates for the deployed vocabulary, as a retraining signal.

    The 'bare_path' field shows what the path rate would be with the protocol stripped.
    """
    vocabulary = read_side_table(spark, detectors or source, "saved_vocabulary")
    term_lookup = with_join_hint(
        vocabulary.withColumnRenamed("field", "listed_under"),
        estimate_table_bytes(vocabulary),
    )
    fields = {name: F.col(name) for name in TEXT_FIELDS} | {
        "bare_path": bare_path(F.col("path"))
    }
    requests = _read_requests(spark, source).withColumn(
        "event_date", utc_date("event_time")
    )
    is_unseen = F.isnull("term_index")
    unseen_count = F.sum(F.when(is_unseen, F.col("count")).otherwise(0))
    return (
        unpivot_fields(requests, fields, ["event_date"])
        .groupBy("event_date", "field", "term")
        .count()
        .withColumn("listed_under", F.replace("field", F.lit("bare_")))
        .join(term_lookup, ["listed_under", "term"], "left")
        .groupBy("event_date", "field")
        .agg(
            F.sum("count").alias("requests"),
            unseen_count.alias("unseen"),
            F.count_if(is_unseen & F.isnotnull("term")).alias("unseen_terms"),
            (unseen_count / F.sum("count")).alias("unseen_share"),
        )
    )


def serving_skew_impact(
    spark: SparkSession, source: str, *, detectors: str | None = None
) -> DataFrame:
    """Count the predictions changed by training-serving skew in the path and time features.

    Training drops the protocol and the UTC offset; the stream keeps the protocol and applies the
    offset.
    """
    detector_names = (BINARY, MULTICLASS)
    saved_detectors = load_detectors(spark, detectors or source, *detector_names)
    aligned_features = {
        "path": bare_path(F.col("path")),
        "unix_time": F.col("unix_time") + F.col("utc_offset"),
    }
    predictions = saved_detectors.verdicts(
        _read_requests(spark, source),
        **{f"served_{name}": name for name in detector_names},
        **{
            f"aligned_{name}": WhatIf(name, aligned_features) for name in detector_names
        },
    )
    return count_prediction_changes(predictions, detector_names, "served", "aligned")


def feature_drift(
    spark: SparkSession, source: str, *, training: str | None = None
) -> DataFrame:
    """Measure each field's total variation distance between the training table and live traffic."""

    def extract_terms(df: DataFrame, is_live: bool) -> DataFrame:
        return (
            unpivot_fields(df, PROFILE_FIELDS)
            .dropna()
            .withColumn("is_live", F.lit(is_live))
        )

    term_counts = checkpoint(
        extract_terms(read_labelled(spark, training or source), is_live=False)
        .unionByName(
            extract_terms(
                _read_requests(spark, source, strip_protocol=True), is_live=True
            )
        )
        .groupBy("field", "term")
        .agg(
            F.count_if(~F.col("is_live")).alias("trained"),
            F.count_if("is_live").alias("live"),
        )
        .drop("term")
    )
    train_count = F.col("trained")
    live_count = F.col("live")
    totals = term_counts.groupBy("field").agg(
        F.sum(train_count).alias("all_trained"), F.sum(live_count).alias("all_live")
    )
    difference = F.abs(
        F.try_divide(train_count, "all_trained") - F.try_divide(live_count, "all_live")
    )
    distance = F.sum(difference) / 2
    drift = (
        lookup_join(term_counts, totals, ["field"])
        .groupBy("field")
        .agg(
            F.count_if(train_count > 0).alias("training_terms"),
            F.count_if(live_count > 0).alias("live_terms"),
            F.count_if((train_count > 0) & (live_count > 0)).alias("shared_terms"),
            F.when(distance > 1, 1.0).otherwise(distance).alias("distance"),
        )
    )
    return fill_missing_fields(
        drift, PROFILE_FIELDS, ["training_terms", "live_terms", "shared_terms"]
    )


def label_delivery_audit(
    spark: SparkSession, source: str, *, utc_offset: int = LOG_OFFSET_SECONDS
) -> DataFrame:
    """Measure label coverage and label delay per request date.

    These limit how fresh a retrained detector can be. Request times are local times, ``utc_offset``
    seconds ahead of the label delivery clock. Rows without a timestamp are excluded.
    """
    rows = with_label_arrival_time(
        read_labelled(spark, source).filter(F.isnotnull("time")), source
    )
    delay = (
        F.unix_seconds("known_at") - to_epoch_units(F.col("time"), SECOND) + utc_offset
    )
    return rows.groupBy(F.col("time").cast("date").alias("request_date")).agg(
        F.count("*").alias("requests"),
        F.count(delay).alias("known"),
        F.count_if(delay <= DAY // SECOND).alias("known_within_a_day"),
        F.count_if(delay.isNull() & (F.col("anomalous") == 1)).alias(
            "unknown_anomalies"
        ),
        F.count_if(F.col("deliveries") > 1).alias("redelivered"),
        F.avg(delay).alias("mean_delay_seconds"),
        F.max(delay).alias("max_delay_seconds"),
    )
