"""Helpers for reading corpus tables and for selecting and keying their rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``pages`` table."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table_name}.parquet")


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` cast to long and ``text`` with nulls replaced by empty strings."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty())


def row_key() -> Column:
    """Build a non-null join key that avoids duplicate-text skew and separates texts sharing an ID."""
    return F.xxhash64(F.col("doc_id").cast("long"), text_or_empty()).alias("row_key")


def wrap_rows(docs: DataFrame, *keys: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct next to ``keys`` to avoid clashes with temporary columns.

    Use ``select("row.*")`` to restore the original rows.
    """
    return docs.select(F.struct("*").alias("row"), *keys)
