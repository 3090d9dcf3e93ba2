"""Skew-aware joins that broadcast tables measured to be small and otherwise salt hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType

from logvigil.functions.draws import DEFAULT_SEED
from logvigil.functions.numbers import total
from logvigil.operators.reshape import with_share
from logvigil.session import shuffle_partitions
from logvigil.sources.scratch import checkpoint

BROADCAST_LIMIT_SETTING = "spark.logvigil.broadcast.maxBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20

_ROW_OVERHEAD_BYTES = 32
_SLOT_BYTES = 8

# Hot key detection: the fraction of rows to sample and the minimum count for a key to qualify.
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLE_COUNT = 100
_SHARDS_PER_PARTITION = 4


def table_bytes(df: DataFrame) -> Column:
    """Return an aggregate that estimates the memory ``df`` uses as a hash join's build side."""
    row_bytes = F.lit(_ROW_OVERHEAD_BYTES + _SLOT_BYTES * len(df.columns)).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += F.coalesce(F.octet_length(field.name), F.lit(0))
        elif isinstance(field.dataType, ArrayType):
            row_bytes += F.coalesce(F.array_size(field.name), F.lit(0)) * _SLOT_BYTES
    return total(row_bytes)


def estimate_table_bytes(df: DataFrame) -> int:
    """Evaluate ``table_bytes`` for ``df``, which should be materialised or cheap to compute."""
    return df.agg(table_bytes(df)).first()[0]


def fits_broadcast(df: DataFrame, size: int) -> bool:
    limit = df.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
    )
    return size <= int(limit)


def with_join_hint(df: DataFrame, size: int) -> DataFrame:
    """Hint a broadcast join if ``size`` allows, else a sort-merge join. Assumes no hot keys."""
    return df.hint("broadcast" if fits_broadcast(df, size) else "merge")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    size: int | None = None,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a lookup table with one row per key.

    The lookup table is checkpointed and measured unless ``size`` gives an upper bound in bytes. If
    small enough, it is broadcast. Otherwise both sides are shuffled, with each hot key salted in
    proportion to its frequency. ``keys`` can supply the join keys of ``df`` from a cheaper plan.
    """
    if size is None:
        lookup_df = checkpoint(lookup_df)
        size = estimate_table_bytes(lookup_df)
    if fits_broadcast(lookup_df, size):
        return df.join(F.broadcast(lookup_df), list(on), how)
    return salted_join(df, lookup_df, on, how, keys)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Run the shuffle variant of ``lookup_join``, for a lookup table known to grow with ``df``.

    Sampling is used only to detect hot keys; all rows are joined.
    """
    sample_df = (
        (df if keys is None else keys)
        .select(*on)
        .sample(_SAMPLE_FRACTION, seed=DEFAULT_SEED)
    )
    return salted_join_from_counts(
        df, lookup_df, on, how, sample_df.withColumn("count", F.lit(1))
    )


def salted_join_from_counts(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str,
    key_counts: DataFrame,
) -> DataFrame:
    """Run a salted join, detecting hot keys from ``key_counts`` (join keys and a ``count``).

    A key is hot if it fills more than one shard, so there are fewer hot keys than shards. Hot keys
    are broadcast as hashes to bound their size in bytes. A hash collision is harmless: it only
    causes an extra key to be salted.
    """
    key_hash = _key_hash(df, on).alias("_hot_key")
    total_shards = _SHARDS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    n_shards = F.ceil(F.col("share") * total_shards)
    hot_keys = checkpoint(
        with_share(
            key_counts.groupBy(key_hash).agg(F.sum("count").alias("count")), "count"
        )
        .filter((n_shards > 1) & (F.col("count") >= _MIN_SAMPLE_COUNT))
        .select("_hot_key", n_shards.alias("_shards"))
    )
    if hot_keys.isEmpty():
        return df.join(lookup_df.hint("merge"), list(on), how)
    salted, replicated = _shard(
        df, lookup_df, on, F.broadcast(hot_keys), F.spark_partition_id()
    )
    return salted.join(replicated.hint("merge"), [*on, "_shard"], how).drop("_shard")


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    spread_by: str,
    shard_rows: int = 256,
) -> DataFrame:
    """Inner-join two DataFrames whose keys may be skewed on both sides.

    A key with few input rows can still produce a huge output, so keys are counted exactly. Left
    rows are salted by the unique ``spread_by`` column into shards of about ``shard_rows`` rows.
    """
    n_shards = F.ceil(F.count("*") / shard_rows).alias("_shards")
    key_hash = _key_hash(left, on).alias("_hot_key")
    hot_keys = checkpoint(
        left.groupBy(key_hash).agg(n_shards).filter(F.col("_shards") > 1)
    )
    hot_keys = with_join_hint(hot_keys, estimate_table_bytes(hot_keys))
    salted, replicated = _shard(left, right, on, hot_keys, F.xxhash64(spread_by))
    join_keys = [*on, "_shard"]
    partitioned = salted.repartition(shuffle_partitions(left.sparkSession), *join_keys)
    return partitioned.join(replicated.hint("merge"), join_keys).drop("_shard")


def _key_hash(left: DataFrame, on: Sequence[str]) -> Column:
    """Hash the join key after casting to the left side's types, since hashes are type-dependent."""
    return F.xxhash64(
        *(F.col(name).try_cast(left.schema[name].dataType) for name in on)
    )


def _shard(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    hot_keys: DataFrame,
    salt: Column,
) -> tuple[DataFrame, DataFrame]:
    """Salt each hot key's left rows across its ``_shards`` and replicate its right rows to each."""
    key_hash = _key_hash(left, on)
    n_shards = F.coalesce("_shards", F.lit(1))

    def with_shard(df: DataFrame, shard: Column) -> DataFrame:
        joined = df.join(hot_keys, key_hash == F.col("_hot_key"), "left")
        return joined.select(*df.columns, shard.alias("_shard"))

    all_shards = F.explode(F.sequence(F.lit(0), n_shards - 1))
    return with_shard(left, F.pmod(salt, n_shards)), with_shard(right, all_shards)
