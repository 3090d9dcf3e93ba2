"""Word tokenization and word n-grams using built-in column expressions."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches runs of digits, lowercase ASCII letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def extract_words(text: Column) -> Column:
    """Split text into words, lowercasing ASCII letters only."""
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``func``.

    The optimizer may inline a column's expression into a lambda, which would re-evaluate it for
    each array element. It never inlines a lambda's own argument.
    """
    return F.transform(F.array(value), func)[0]


def index_range(start: Column, stop: Column) -> Column:
    """Return an array of the integers from ``start`` (inclusive) to ``stop`` (exclusive)."""
    empty_array = F.array_repeat(F.lit(0), 0)
    return F.when(start < stop, F.sequence(start, stop - 1)).otherwise(empty_array)


def grams(words: Column, n: int, combine: Callable[..., Column] = F.xxhash64) -> Column:
    """Apply ``combine`` to each word n-gram in order; fewer than ``n`` words give an empty array."""

    def build_ngrams(words: Column) -> Column:
        starts = index_range(F.lit(0), F.size(words) - (n - 1))
        return F.transform(
            starts, lambda i: combine(*(words[i + offset] for offset in range(n)))
        )

    return evaluate_once(words, build_ngrams)
