"""Build vocabularies for categorical fields and encode their values as indices."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logvigil.operators.joins import lookup_join, table_bytes
from logvigil.operators.ordering import add_row_numbers
from logvigil.operators.reshape import unpivot_fields
from logvigil.session import shuffle_partitions

# Bins per feature in tree models; one is reserved for null, unseen and rare values.
TREE_BINS = 1_024
MAX_TERMS = TREE_BINS - 1

_MAX_RANKING_SHARDS = 1_024


def _frequency_desc_order() -> list[Column]:
    return [F.desc("occurrences"), F.asc("term")]


def count_terms(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Count the ``occurrences`` of each non-null ``term`` per ``field``."""
    terms = unpivot_fields(df, fields).dropna(subset="term")
    return terms.groupBy("field", "term").agg(F.count("*").alias("occurrences"))


def index_terms(counts: DataFrame) -> DataFrame:
    """Index each field's terms from 0 by descending frequency, breaking ties by term."""
    ranked = add_row_numbers(
        counts, _frequency_desc_order(), "term_index", within=["field"]
    )
    return ranked.select(*counts.columns, "term_index")


def top_terms(counts: DataFrame, limit: int = MAX_TERMS) -> DataFrame:
    """Return each field's top ``limit`` terms in ``index_terms`` order, without a global sort.

    A top term of a field is also a top term of its shard, so the final ranking only needs at most
    ``limit`` terms from each shard.
    """

    def take_top_k(terms: DataFrame, *partition_cols: Column | str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*_frequency_desc_order())
        ranked = terms.withColumn("term_index", F.row_number().over(window) - 1)
        return ranked.filter(F.col("term_index") < limit)

    num_shards = min(shuffle_partitions(counts.sparkSession), _MAX_RANKING_SHARDS)
    shard = F.pmod(F.xxhash64("term"), F.lit(num_shards))
    return take_top_k(take_top_k(counts, "field", shard), "field")


def apply_indices(
    df: DataFrame,
    vocabulary: DataFrame,
    features: Mapping[str, str],
    labels: Mapping[str, str],
) -> DataFrame:
    """Add each field's index as a double, using a stored vocabulary of any size.

    ``features`` and ``labels`` map input fields to output columns. Null or out-of-vocabulary values
    get the field's last index plus one for features, and null for labels. Label fields missing from
    ``df`` are skipped. Each field's vocabulary is broadcast only if it is small enough.
    """
    labels = {field: name for field, name in labels.items() if field in df.columns}
    output_cols = {**features, **labels}
    vocabulary = vocabulary.filter(F.col("field").isin(*output_cols))
    field_stats = (
        vocabulary.groupBy("field").agg(F.count("*"), table_bytes(vocabulary)).collect()
    )
    sizes = {
        field: (num_terms, size_bytes) for field, num_terms, size_bytes in field_stats
    }
    encoded = df
    for field, name in output_cols.items():
        num_terms, size_bytes = sizes.get(field, (0, 0))
        indices = vocabulary.filter(F.col("field") == field).select(
            F.col("term").alias("_term"), F.col("term_index").cast("double").alias(name)
        )
        term = F.col(field).cast("string").alias("_term")
        encoded = lookup_join(
            encoded.select("*", term),
            indices,
            ["_term"],
            "left",
            size_bytes,
            keys=df.select(term),
        ).drop("_term")
        if field in features:
            encoded = encoded.fillna({name: float(num_terms)})
    return encoded
