"""Vocabularies, label indices, features and splits of the labelled table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logvigil.functions.draws import DEFAULT_SEED
from logvigil.functions.numbers import ratio
from logvigil.operators.features import (
    FEATURE_COLUMNS,
    LABEL_COLUMNS,
    assemble_features,
    unmapped_categories,
    filter_complete_rows,
    with_split,
)
from logvigil.operators.rates import with_request_rates
from logvigil.operators.reshape import fill_missing_fields, unpivot_fields
from logvigil.operators.vocabulary import top_terms, count_terms, index_terms
from logvigil.schemas import LABEL_FIELDS, TEXT_FIELDS
from logvigil.sources.labelled import read_labelled
from logvigil.sources.scratch import checkpoint, resolve_output_folder, store
from logvigil.sources.tables import load_class_names, read_side_table


def fit_vocabularies(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Index every value of the five text fields by falling frequency, as ``vocabulary.parquet``."""
    vocabulary = index_terms(count_terms(read_labelled(spark, source), TEXT_FIELDS))
    return store(
        vocabulary, f"{resolve_output_folder(spark, output)}/vocabulary.parquet"
    )


def capped_vocabulary_coverage(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Cap each vocabulary to fit the tree models' bins, and report its traffic coverage.

    The retained terms are written to ``saved_vocabulary.parquet``, in the format used for scoring.
    """
    is_anomalous = F.col("anomalous") == 1
    term_counts = checkpoint(
        unpivot_fields(read_labelled(spark, source), TEXT_FIELDS, ["anomalous"])
        .groupBy("field", "term")
        .agg(
            F.count("*").alias("occurrences"), F.count_if(is_anomalous).alias("flagged")
        )
    )
    capped_vocabulary = store(
        top_terms(term_counts.dropna(subset="term")),
        f"{resolve_output_folder(spark, output)}/saved_vocabulary.parquet",
    )
    field_totals = term_counts.groupBy("field").agg(
        F.count("term").alias("terms"),
        F.sum("occurrences").alias("all_rows"),
        F.sum("flagged").alias("all_flagged"),
    )
    capped_totals = capped_vocabulary.groupBy("field").agg(
        F.count("*").alias("kept_terms"),
        F.max_by("term", "term_index").alias("last_term"),
        F.sum("occurrences").alias("kept_rows"),
        F.sum("flagged").alias("kept_flagged"),
    )
    joined = field_totals.join(capped_totals, "field", "left")
    return fill_missing_fields(
        joined, TEXT_FIELDS, joined.drop("field", "last_term").columns
    ).select(
        "field",
        "terms",
        "kept_terms",
        "last_term",
        "kept_rows",
        (F.col("all_rows") - F.col("kept_rows")).alias("other_rows"),
        (F.col("all_flagged") - F.col("kept_flagged")).alias("other_anomalies"),
        ratio("kept_rows", "all_rows").alias("coverage"),
    )


def assemble_training_features(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    as_vector: bool = False,
) -> DataFrame:
    """Fit and save text and label indices; encode complete rows as eight features and two labels.

    With ``as_vector`` the features are returned as one MLlib vector. The saved
    ``vocabulary.parquet`` can be passed to ``assemble_features`` to encode other rows, with or
    without labels.
    """
    labelled = read_labelled(spark, source)
    vocabulary = index_terms(count_terms(labelled, TEXT_FIELDS + LABEL_FIELDS))
    vocabulary = store(
        vocabulary, f"{resolve_output_folder(spark, output)}/vocabulary.parquet"
    )
    assembled = assemble_features(filter_complete_rows(labelled), vocabulary)
    return assembled.select(
        "row_id", *_feature_columns(as_vector), *LABEL_COLUMNS.values()
    )


def assemble_inference_features(
    spark: SparkSession,
    source: str,
    *,
    detectors: str | None = None,
    as_vector: bool = False,
) -> DataFrame:
    """Encode every row as eight features with the deployed vocabulary; missing numbers are NaN."""
    vocabulary = read_side_table(spark, detectors or source, "saved_vocabulary")
    assembled = assemble_features(
        read_labelled(spark, source).drop(*LABEL_FIELDS), vocabulary
    )
    return assembled.select("row_id", *_feature_columns(as_vector))


def _feature_columns(as_vector: bool) -> tuple[str, ...]:
    return ("features",) if as_vector else FEATURE_COLUMNS


def label_index_mapping(spark: SparkSession, source: str) -> DataFrame:
    """Return the frequency-based index of each binary and class label.

    This shows where frequency indexing would mislead: if anomalies are the majority, they get
    index 0. Detectors therefore train on fixed class indices.
    """
    return index_terms(count_terms(read_labelled(spark, source), LABEL_FIELDS)).select(
        F.col("field").alias("target"),
        F.col("term").alias("label"),
        "occurrences",
        F.col("term_index").cast("int").alias("label_index"),
    )


def unmapped_labels(
    spark: SparkSession, source: str, *, detectors: str | None = None
) -> DataFrame:
    """Find the categories in the training data that are missing from the detectors' class list."""
    class_names = load_class_names(spark, detectors or source)
    return unmapped_categories(read_labelled(spark, source), class_names)


def split_train_test(
    spark: SparkSession,
    source: str,
    *,
    train_weight: float = 0.8,
    test_weight: float = 0.2,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Create a reproducible random train/test split of the labelled table."""
    split = with_split(read_labelled(spark, source), (train_weight, test_weight), seed)
    return split.select("row_id", "category", "split")


def request_rate_features(spark: SparkSession, source: str) -> DataFrame:
    """Compute each request's rolling site and client rates, which define floods and bursts.

    The windows cover the 60 seconds or the hour up to and including the request's timestamp, so no
    future data leaks in. ``client_gap_ms`` is the time since the client's previous request.
    """
    traffic = read_labelled(spark, source)
    return with_request_rates(traffic.select("row_id", "ip", "time"), traffic).drop(
        "ip", "time"
    )
