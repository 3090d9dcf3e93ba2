"""Splits tokenized documents into pieces and packs them into as few sequences as it can.

Only the histogram of piece lengths is collected to the driver, where ``packing_plan`` turns it into
configuration counts. Pieces of each length are numbered on the executors, and each piece's sequence
and offset are computed from that row number. No task holds more than its own partition of pieces.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logvigil.functions.numbers import floor_div
from logvigil.llm.arrays import as_binary, expand_runs, counts_to_offsets, text_batches
from logvigil.llm.corpus import wrap_rows, select_id_and_text
from logvigil.llm.memory import releasing
from logvigil.llm.packing_plan import Configuration, plan_sequences
from logvigil.llm.tokens import ID_TYPE, broadcast_encoder
from logvigil.operators.joins import lookup_join, estimate_table_bytes
from logvigil.operators.ordering import add_row_numbers
from logvigil.sources.scratch import store
from logvigil.sources.tables import constant_table

DEFAULT_CAPACITY = 1024
DEFAULT_END_ID = 2

_BATCH_BYTES = 4 * 2**20


def cut_pieces(
    docs: DataFrame,
    capacity: int = DEFAULT_CAPACITY,
    end_id: int = DEFAULT_END_ID,
    tokenizer: str | None = None,
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split it only if it exceeds the capacity.

    Every piece of a document except the first is full. A piece has a ``doc_id``, a ``piece`` index,
    the ``start`` and ``length`` of its token range, and ``token_ids`` as little-endian 32-bit
    integers. A null or empty text yields only ``end_id``. Rows with null or duplicate ids are split
    like any other.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer)

    @releasing
    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_batches(_BATCH_BYTES, batch["text"]):
                ids, counts = encoder.value.ids(batch["text"][rows])
                ids = np.insert(ids, np.cumsum(counts), end_id)
                row_idx, piece_idx = expand_runs(counts // capacity + 1)
                ends = counts[row_idx] % capacity + 1 + piece_idx * capacity
                lengths = np.minimum(ends, capacity)
                token_ids = as_binary(
                    ids.view(np.uint8), counts_to_offsets(lengths) * ID_TYPE.itemsize
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows].take(row_idx),
                        "piece": piece_idx.astype(np.int32),
                        "start": ends - lengths,
                        "length": lengths,
                        "token_ids": token_ids.cast(pa.binary()),
                    }
                )

    schema = "doc_id long, piece int, start long, length long, token_ids binary"
    return select_id_and_text(docs).mapInArrow(tokenize_and_split, schema)


def pack_pieces(pieces: DataFrame, capacity: int = DEFAULT_CAPACITY) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within it, without gaps.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to the capacity. Other
    columns pass through, but an existing ``sequence_id`` or ``offset`` is overwritten. Pieces of
    equal length are assigned in id and piece order, so the result does not depend on partitioning.
    """
    # Materialize first: a sort reads its input twice, and tokenization is the expensive step.
    rows = store(wrap_rows(pieces, F.col("length").cast("long").alias("length")))
    length = F.col("length")
    demand = np.zeros(capacity + 1, np.int64)
    for size, count in (
        rows.groupBy(F.when(length.between(1, capacity), length)).count().collect()
    ):
        if size is None:
            raise ValueError(f"{count:,} pieces have no length from 1 to {capacity}")
        demand[size] = count
    slots = constant_table(
        pieces.sparkSession,
        _iter_slots(plan_sequences(demand)),
        "length long, first long, stop long, each long, first_sequence long, first_offset long",
    )
    numbered = add_row_numbers(
        rows, ["row.doc_id", "row.piece"], "number", within=["length"]
    )
    assigned = lookup_join(
        numbered, slots, ["length"], size=estimate_table_bytes(slots)
    ).filter((F.col("first") <= F.col("number")) & (F.col("number") < F.col("stop")))
    position = F.col("number") - F.col("first")
    row = (
        F.col("row")
        .withField(
            "sequence_id", F.col("first_sequence") + floor_div(position, F.col("each"))
        )
        .withField("offset", F.col("first_offset") + position % F.col("each") * length)
    )
    return assigned.select(row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's ``token_ids`` and the ``doc_ids`` and ``lengths`` of its pieces."""
    pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "token_ids"))
    )
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select("sequence_id", token_ids, "pieces.doc_id", "pieces.length")
        .toDF("sequence_id", "token_ids", "doc_ids", "lengths")
    )


def _iter_slots(plan: Counter[Configuration]) -> Iterator[tuple[int, ...]]:
    """Yield the row-number range and sequence placement for each length in each configuration."""
    assigned, sequence_id = Counter(), 0
    for configuration, count in sorted(plan.items()):
        offset = 0
        for length, group in groupby(configuration):
            per_sequence = len(list(group))
            yield length, assigned[length], assigned[
                length
            ] + per_sequence * count, per_sequence, sequence_id, offset
            assigned[length] += per_sequence * count
            offset += per_sequence * length
        sequence_id += count
