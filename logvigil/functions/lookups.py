"""CASE WHEN lookups for constant mappings that are too small to justify a join."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def lookup_value(key: Column, mapping: Mapping, data_type: str) -> Column:
    """Return the value mapped to ``key``, or null if the key is missing."""
    case_expr = F.when(F.lit(False), None)
    for map_key, value in mapping.items():
        case_expr = case_expr.when(key == map_key, value)
    return case_expr.cast(data_type)


def lookup_class_name(index: Column, class_names: Mapping[int, str]) -> Column:
    """Return the display name for a class index, or null if the index is unknown."""
    return lookup_value(index, class_names, "string")
