"""Build training examples and feature vectors from labelled rows."""

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logvigil.functions.draws import DEFAULT_SEED, KeyedRandom
from logvigil.functions.lookups import lookup_value
from logvigil.functions.times import SECOND, to_epoch_units
from logvigil.operators.vocabulary import apply_indices
from logvigil.schemas import NUMBER_FEATURES, TEXT_FIELDS

INDEX_COLUMNS = {field: f"{field}_idx" for field in TEXT_FIELDS}
LABEL_COLUMNS = {"anomalous": "binary_label", "category": "class_label"}
FEATURE_COLUMNS = (*NUMBER_FEATURES, *INDEX_COLUMNS.values())

# These fields must be non-null for a row to be used in training.
REQUIRED_FIELDS = ("time", "status", "size")


def with_unix_time(df: DataFrame) -> DataFrame:
    """Add ``unix_time`` in whole epoch seconds, interpreting the timezone-naive ``time`` as UTC."""
    return df.withColumn("unix_time", to_epoch_units(F.col("time"), SECOND))


def filter_complete_rows(df: DataFrame) -> DataFrame:
    """Drop rows with a null in any required field and add ``unix_time``."""
    return with_unix_time(
        df.filter(" AND ".join(f"{f} IS NOT NULL" for f in REQUIRED_FIELDS))
    )


def binary_examples(labelled_df: DataFrame) -> DataFrame:
    """Return complete rows flagged 0 or 1. The flag is the ``label``, regardless of frequency."""
    flag = F.col("anomalous")
    return (
        filter_complete_rows(labelled_df)
        .filter(flag.isin(0, 1))
        .withColumn("label", flag)
    )


def class_examples(labelled_df: DataFrame, class_names: Mapping[int, str]) -> DataFrame:
    """Return complete rows with a known category, using its class index as the ``label``."""
    indices = {name: index for index, name in class_names.items()}
    matched_df = filter_complete_rows(labelled_df).filter(
        F.col("category").isin(list(indices))
    )
    return matched_df.withColumn(
        "label", lookup_value(F.col("category"), indices, "int")
    )


def unmapped_categories(
    labelled_df: DataFrame, class_names: Mapping[int, str]
) -> DataFrame:
    """Return the count and first row ID of each category that ``class_examples`` excludes."""
    is_mapped = F.col("category").isin(list(class_names.values()))
    return (
        labelled_df.filter(F.col("category").isNotNull() & ~is_mapped)
        .groupBy("category")
        .agg(F.count("*").alias("occurrences"), F.min("row_id").alias("first_row_id"))
    )


def with_split(
    df: DataFrame, weights: Sequence[float] = (0.8, 0.2), seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``split`` ('train' or 'test') based on ``row_id``, regardless of partitioning."""
    train, test = weights
    if min(train, test) < 0 or train + test <= 0:
        raise ValueError(f"weights must not be negative, nor both zero: {weights}")
    is_test = KeyedRandom(seed, "row_id").fraction("split") < test / (train + test)
    return df.withColumn("split", F.when(is_test, "test").otherwise("train"))


def training_rows(examples: DataFrame) -> DataFrame:
    """Return the training rows of the default train/test split."""
    return with_split(examples).filter(F.col("split") == "train")


def assemble_features(df: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add the eight features as doubles and as a ``features`` vector. Numeric nulls become NaN.

    Any label columns present in ``df`` are also indexed.
    """
    indexed_df = apply_indices(
        with_unix_time(df), vocabulary, INDEX_COLUMNS, LABEL_COLUMNS
    )
    numeric_cols = {
        name: F.coalesce(F.col(name).cast("double"), F.lit(float("nan")))
        for name in NUMBER_FEATURES
    }
    assembler = VectorAssembler(
        inputCols=list(FEATURE_COLUMNS), outputCol="features", handleInvalid="keep"
    )
    return assembler.transform(indexed_df.withColumns(numeric_cols))


def standardise_features(
    df: DataFrame, columns: Sequence[Column], min_stddev: float = 0.0
) -> Column:
    """Return an array of z-scores for ``columns``, using statistics computed over ``df``.

    Constant columns become 0, and the divisor is at least ``min_stddev``. The mean and standard
    deviation are rounded to ten significant digits, as their last digits depend on summation order.
    """
    stats = (F.struct(F.avg(c), F.stddev_pop(c), F.min(c) < F.max(c)) for c in columns)
    z_scores = []
    for column, (mean, stddev, has_variance) in zip(
        columns, df.agg(*stats).first(), strict=True
    ):
        mean, stddev = (float(f"{stat or 0:.10g}") for stat in (mean, stddev))
        z_scores.append(
            (column - mean) / max(stddev, min_stddev) if has_variance else F.lit(0.0)
        )
    return F.array(*z_scores)
