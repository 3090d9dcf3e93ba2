"""DataFrame reshaping helpers shared across jobs."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logvigil.sources.tables import constant_table


def compute_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    With ``withColumn``, Catalyst's predicate pushdown inlines the expression into a downstream
    filter once per reference. Wrapping it in a generator blocks the pushdown.
    """
    aliased = [column.alias(name) for name, column in columns.items()]
    return rows.select("*", F.inline(F.array(F.struct(*aliased))))


def unpivot_fields(
    rows: DataFrame,
    fields: Sequence[str] | Mapping[str, Column],
    id_cols: Sequence[str] = (),
) -> DataFrame:
    """Unpivot ``fields`` into rows of ``field`` (the name) and ``term`` (the value as a string)."""
    columns = (
        fields
        if isinstance(fields, Mapping)
        else {name: F.col(name) for name in fields}
    )
    as_text = rows.select(
        *id_cols, *(col.cast("string").alias(name) for name, col in columns.items())
    )
    return as_text.unpivot(list(id_cols), list(columns), "field", "term")


def fill_missing_fields(
    summary: DataFrame, fields: Sequence[str], fill_cols: Sequence[str]
) -> DataFrame:
    """Add rows for fields missing from a per-field summary, and zero-fill ``fill_cols``."""
    expected = constant_table(
        summary.sparkSession, [(field,) for field in fields], "field string"
    )
    return expected.join(summary, "field", "left").fillna(0, list(fill_cols))


def with_share(counts: DataFrame, count_col: str) -> DataFrame:
    """Add ``share``: each row's count as a fraction of the total."""
    return counts.withColumn(
        "share", F.col(count_col) / counts.agg(F.sum(count_col)).scalar()
    )
