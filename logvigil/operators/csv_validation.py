"""Validation, type inference and casting for labelled CSV lines."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logvigil.functions.csv_lines import has_valid_quoting, split_raw_fields, unquote
from logvigil.functions.numbers import parse_integer
from logvigil.functions.times import parse_csv_time
from logvigil.operators.reshape import compute_once
from logvigil.schemas import TRAINING_FIELDS

# Data types of the non-string columns.
DECLARED_TYPES = {
    "time": "timestamp_ntz",
    "status": "int",
    "size": "int",
    "anomalous": "int",
}

_TYPE_INFERENCE_ORDER = ("int", "bigint", "double", "timestamp_ntz")


def _parse_as(text: Column, data_type: str) -> Column:
    if data_type == "timestamp_ntz":
        return parse_csv_time(text)
    if data_type == "double":
        return text.try_cast(data_type)
    return parse_integer(text, data_type)


def split_csv_lines(lines: DataFrame) -> DataFrame:
    """Skip headers and add the ten string fields, plus a rejection ``reason`` if malformed."""
    line, fields = F.col("value"), F.col("_fields")
    reason = F.when(~has_valid_quoting(line, fields), "bad_quoting").when(
        F.size(fields) != len(TRAINING_FIELDS), "wrong_field_count"
    )
    string_cols = {
        name: unquote(F.get(fields, i)) for i, name in enumerate(TRAINING_FIELDS)
    }
    split_df = compute_once(
        lines.filter(F.col("line_no") != 0), _fields=split_raw_fields(line)
    )
    return compute_once(split_df, **string_cols, reason=reason).drop("_fields")


def infer_types(split_df: DataFrame) -> dict[str, str]:
    """Infer the narrowest type that fits all values in each column, omitting string columns."""
    candidates = [
        (name, data_type)
        for name in TRAINING_FIELDS
        for data_type in _TYPE_INFERENCE_ORDER
    ]
    parse_checks = (
        F.bool_and(
            F.when(
                F.col(name).isNotNull(), _parse_as(F.col(name), data_type).isNotNull()
            )
        )
        for name, data_type in candidates
    )
    results = split_df.filter(F.col("reason").isNull()).agg(*parse_checks).first()
    types = {}
    for (name, data_type), is_parseable in zip(candidates, results, strict=True):
        if is_parseable:
            types.setdefault(name, data_type)
    return types


def apply_types(split_df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast fields to ``types``. The first failed cast sets ``reason`` if it is not already set."""
    typed_cols = {
        name: _parse_as(F.col(name), data_type) for name, data_type in types.items()
    }
    cast_errors = [
        F.when(F.col(name).isNotNull() & value.isNull(), f"bad_{name}")
        for name, value in typed_cols.items()
    ]
    return split_df.withColumns(
        {**typed_cols, "reason": F.coalesce("reason", *cast_errors)}
    )


def select_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the lines that passed validation as a labelled table."""
    valid_df = validated_df.filter(F.col("reason").isNull())
    return valid_df.select(F.col("line_id").alias("row_id"), *TRAINING_FIELDS)


def rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the invalid lines with their source file, line number and rejection reason."""
    return validated_df.dropna(subset="reason").select(
        "csv_file", "line_no", "value", "reason"
    )
