"""Safe arithmetic for cases where Spark's built-ins would fail or lose precision."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LONG_MAX = 2**63 - 1


def parse_integer(text: Column, data_type: str = "int") -> Column:
    """Parse an optionally signed integer, returning null on invalid input or overflow."""
    return F.when(text.rlike(r"\A[+-]?\d+\z"), text.try_cast(data_type))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either value is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Floor-divide integers without casting to double."""
    divisor = F.lit(divisor)
    return F.call_function("div", value - F.pmod(value, divisor), divisor)


def wide(value: Column) -> Column:
    """Cast an integer to ``decimal(38,0)`` so that products of counts stay exact."""
    return value.cast("decimal(38,0)")


def total(counts: Column | str) -> Column:
    """Sum counts, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(counts), F.lit(0))
