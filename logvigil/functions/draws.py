"""Deterministic pseudorandom column expressions.

Each value is a hash of the seed, the row key and a salt naming its purpose. Unlike ``rand()``, it
does not depend on partitioning or row order, so task retries produce the same values.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from logvigil.functions.numbers import LONG_MAX

DEFAULT_SEED = 42


class KeyedRandom:
    """Random generator for rows identified by ``keys``. Different salts give independent values."""

    def __init__(self, seed: int, *keys: Column | str):
        self._seed = seed
        self._keys = keys

    def below(self, salt: str, bound: Column | int) -> Column:
        """Return a uniform random integer in ``[0, bound)``."""
        return F.pmod(
            F.xxhash64(F.lit(f"{self._seed}:{salt}"), *self._keys), F.lit(bound)
        )

    def between(self, salt: str, low: Column | int, high: Column | int) -> Column:
        """Return a uniform random integer in ``[low, high]``."""
        range_size = F.least(F.lit(high).cast("long") - low, F.lit(LONG_MAX - 1)) + 1
        return self.below(salt, range_size) + low

    def fraction(self, salt: str) -> Column:
        """Return a uniform random double in ``[0, 1)``."""
        return self.below(salt, 2**53) / 2**53

    def choice(self, salt: str, options: Sequence) -> Column:
        """Sample uniformly from a small sequence of constants."""
        return F.get(F.lit(list(options)), self.below(salt, len(options)).cast("int"))
