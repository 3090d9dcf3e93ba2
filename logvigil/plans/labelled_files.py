"""Converting labelled data between tables, CSV and logs, and validating it before training."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logvigil.anomalies import NORMAL_CATEGORY
from logvigil.functions.log_lines import format_log_line
from logvigil.operators.csv_validation import (
    DECLARED_TYPES,
    apply_types,
    select_valid_rows,
    infer_types,
    rejected_lines,
    split_csv_lines,
)
from logvigil.operators.features import REQUIRED_FIELDS
from logvigil.operators.ordering import add_row_numbers
from logvigil.operators.reshape import with_share
from logvigil.schemas import RECORD_FIELDS, TRAINING_FIELDS
from logvigil.session import run_concurrently
from logvigil.sources.labelled import (
    csv_line,
    read_csv_lines,
    read_labelled,
    write_labelled_csv,
)
from logvigil.sources.logs import REQUIRED_LINE_FIELDS
from logvigil.sources.scratch import checkpoint, resolve_output_folder, store

log = logging.getLogger(__name__)

HEALTHY_ANOMALY_SHARE = (0.05, 0.10)


def load_labelled_csv(
    spark: SparkSession, source: str, *, output: str | None = None, infer: bool = False
) -> DataFrame:
    """Load labelled CSV into a table using the declared schema, or an inferred one with ``infer``.

    Writes ``labelled_requests.parquet`` to ``output``, along with ``rejected_lines.parquet``, which
    holds the file, line number, text and reason for every rejected line.
    """
    output = resolve_output_folder(spark, output)
    parsed = split_csv_lines(read_csv_lines(spark, source))
    validated = apply_types(parsed, infer_types(parsed) if infer else DECLARED_TYPES)
    validated = checkpoint(
        validated.withColumn("value", F.when(F.isnotnull("reason"), F.col("value")))
    )
    writes = [
        partial(
            store, select_valid_rows(validated), f"{output}/labelled_requests.parquet"
        ),
        partial(store, rejected_lines(validated), f"{output}/rejected_lines.parquet"),
    ]
    valid_rows, _ = run_concurrently(spark, writes)
    return valid_rows.withColumnRenamed("row_id", "line_id")


def export_labelled_csv(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Write the labelled table as CSV in time order, and return the line written for each row.

    Under ``output``, ``labelled_csv`` holds all rows and ``normal_csv`` those with ``anomalous`` 0.
    """
    output = resolve_output_folder(spark, output)
    ordered = checkpoint(read_labelled(spark, source).orderBy("time", "row_id"))
    writes = [
        partial(write_labelled_csv, ordered, f"{output}/labelled_csv"),
        partial(
            write_labelled_csv,
            ordered.filter(F.col("anomalous") == 0),
            f"{output}/normal_csv",
        ),
    ]
    run_concurrently(spark, writes)
    return ordered.select("row_id", csv_line().alias("csv_line"))


def export_replay_log(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Write the labelled table as an unlabelled log in time order, and return its numbered lines.

    The log is written to ``output/replay_log`` and can be published to test a detector on known
    traffic. Rows missing an IP address, time, method, path or status are dropped.
    """
    rows = read_labelled(spark, source).dropna(subset=REQUIRED_LINE_FIELDS)
    numbered = add_row_numbers(
        rows.select("row_id", *RECORD_FIELDS), ["time", "row_id"], "line_no"
    )
    lines = numbered.select("row_id", "line_no", format_log_line().alias("line"))
    lines.select("line").write.text(
        f"{resolve_output_folder(spark, output)}/replay_log"
    )
    return lines


def labelled_table_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count the total, incomplete, inconsistently labelled and duplicate rows per category.

    Logs a warning if the anomaly rate is outside the recommended range for training.
    """
    category = F.col("category")
    anomaly_flag = F.col("anomalous")
    row_count = F.col("count")

    def count_rows_if(condition):
        return F.sum(F.when(condition, row_count).otherwise(0))

    is_incomplete = F.greatest(*(F.isnull(field) for field in REQUIRED_FIELDS))
    has_label_conflict = category.isNotNull() & ~anomaly_flag.eqNullSafe(
        (category != NORMAL_CATEGORY).cast("int")
    )
    distinct_rows = read_labelled(spark, source).groupBy(*TRAINING_FIELDS).count()
    audit = checkpoint(
        distinct_rows.groupBy("category").agg(
            F.sum(row_count).alias("requests"),
            count_rows_if(is_incomplete).alias("unusable"),
            count_rows_if(has_label_conflict).alias("conflicting"),
            F.sum(row_count - 1).alias("repeats"),
            count_rows_if(anomaly_flag == 1).alias("flagged"),
        )
    )
    anomaly_rate = audit.agg(F.try_divide(F.sum("flagged"), F.sum("requests"))).first()[
        0
    ]
    low, high = HEALTHY_ANOMALY_SHARE
    if anomaly_rate is not None and not low <= anomaly_rate <= high:
        log.warning(
            f"{anomaly_rate:.1%} of the rows are anomalous; aim for {low:.0%} to {high:.0%}"
        )
    return with_share(audit, "requests").select(
        "category", "requests", "share", "unusable", "conflicting", "repeats"
    )
