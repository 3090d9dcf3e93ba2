"""Shuffling records that are too small and too many to be rows of their own.

Records are NumPy structures with a ``shard`` field. They travel as compressed blocks, and a task
gets them back one shard at a time, so its memory follows the size of a shard and not of its share.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from logvigil.llm.arrays import (
    mark_run_starts,
    counts_to_offsets,
    find_runs,
    stable_argsort,
)
from logvigil.llm.memory import releasing
from logvigil.session import shuffle_partitions

BLOCK_SCHEMA = "shard int, block binary"

# With more shards than this, a batch would leave too few records for each block. Blocks then go to
# a range of shards first, and are divided further on arrival.
_FAN_OUT = 8_192
_SHARDS_PER_TASK = 128
_HELD_BYTES = 2**25

Records = Iterator[np.ndarray]
Batches = Iterator[pa.RecordBatch]


def pack_blocks(records: np.ndarray, shards: int) -> pa.RecordBatch:
    """Records that are bound for some of so many shards, as rows of ``BLOCK_SCHEMA``."""
    return _pack_by_stride(records, _shuffle_strides(shards)[0])


def map_shards(
    blocks: DataFrame,
    shards: int,
    layout: list,
    work: Callable[[Records], Batches],
    schema: str,
) -> DataFrame:
    """Call ``work`` for each shard that has records, passing them in arrays of bounded size."""

    def divide(stride: int, batches: Batches) -> Batches:
        for records in _unpack_blocks(_iter_blocks(batches), layout):
            yield _pack_by_stride(records, stride)

    @releasing
    def apply(batches: Batches) -> Batches:
        for _, own in groupby(_iter_blocks(batches), itemgetter(0)):
            yield from work(_unpack_blocks(own, layout))

    for stride in _shuffle_strides(shards)[1:]:
        blocks = blocks.hint("rebalance", "shard").mapInArrow(
            partial(divide, stride), BLOCK_SCHEMA
        )
    tasks = max(shuffle_partitions(blocks.sparkSession), shards // _SHARDS_PER_TASK)
    dealt = blocks.repartitionById(tasks, "shard").sortWithinPartitions("shard")
    return dealt.mapInArrow(apply, schema)


def _shuffle_strides(shards: int) -> list[int]:
    """For how many shards a block is bound, on each leg of its way."""
    strides = [1]
    while strides[0] * _FAN_OUT < shards:
        strides.insert(0, strides[0] * _FAN_OUT)
    return strides


def _pack_by_stride(records: np.ndarray, stride: int) -> pa.RecordBatch:
    records = records.take(stable_argsort(records["shard"] // stride))
    targets = records["shard"] // stride
    firsts, counts = find_runs(mark_run_starts(targets))
    raw = records.view(np.uint8)
    compress = zstandard.ZstdCompressor(level=1).compress
    edges = (counts_to_offsets(counts) * records.itemsize).tolist()
    blocks = pa.array(
        [compress(raw[start:end]) for start, end in pairwise(edges)], pa.binary()
    )
    return pa.record_batch({"shard": targets[firsts], "block": blocks})


def _iter_blocks(batches: Batches) -> Iterator[tuple[int, pa.BinaryScalar]]:
    for batch in batches:
        yield from zip(batch["shard"].to_pylist(), batch["block"])


def _unpack_blocks(
    rows: Iterable[tuple[int, pa.BinaryScalar]], layout: list
) -> Records:
    held = bytearray()
    decompress = zstandard.ZstdDecompressor().decompress
    for _, block in rows:
        if len(held) > _HELD_BYTES:
            yield np.frombuffer(held, layout)
            held = bytearray()
        held += decompress(block.as_py())
    yield np.frombuffer(held, layout)
