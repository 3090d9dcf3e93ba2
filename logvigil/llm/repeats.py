"""Exact substring deduplication: remove passages that already occur in an earlier document.

Suffixes are sorted with prefix-free parsing (see ``prefix_free``), in two passes over the texts.

1. Only a fingerprint of each trigger is shuffled. A phrase whose trigger is in no other document
   cannot be part of a repeat, so most of a typical corpus is pruned at a few bytes per phrase.
2. The candidate ranges are parsed again, and their phrases are sharded by trigger. Each shard
   builds and combines the suffix arrays of its dictionary and parse. Equal windows are then
   adjacent, and all but the earliest document's are repeats. Matching compares bytes, not hashes.

There is about one phrase per twelve bytes, too many for one row each, so they are shuffled as
packed records (see ``blocks``). Equal records are combined before the shuffle and while a shard is
read, so even a passage found in a third of all documents causes no task skew.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logvigil.llm.arrays import (
    TextBuffer,
    to_text_buffer,
    mark_run_starts,
    expand_runs,
    hash_ranges,
    mix64,
    counts_to_offsets,
    find_runs,
    slices_by_size,
    stable_argsort,
)
from logvigil.llm.blocks import BLOCK_SCHEMA, Batches, Records, map_shards, pack_blocks
from logvigil.llm.corpus import wrap_rows, select_id_and_text, text_or_empty
from logvigil.llm.memory import limit_arrow_batch_size, releasing
from logvigil.llm.prefix_free import (
    PrefixFreeParse,
    context_length,
    extract_padded_ranges,
    order_suffixes,
    parse_phrases,
    trigger_length,
)
from logvigil.llm.words import evaluate_once
from logvigil.operators.joins import lookup_join, estimate_table_bytes
from logvigil.session import shuffle_partitions
from logvigil.sources.scratch import store

DEFAULT_MIN_BYTES = 50

# A byte range of a document. ``variant`` is a hash that distinguishes texts with the same id.
_SPAN_DTYPE = [
    ("doc_id", "i8"),
    ("variant", "i4"),
    ("start", "i4"),
    ("size", "i4"),
    ("shard", "i4"),
]
# A span representing ``weight`` occurrences of a ``key``. Weight 0 marks it as already resolved.
_OCCURRENCE_DTYPE = [*_SPAN_DTYPE, ("weight", "f4"), ("key", "u4")]

_BATCH_BYTES = 2**21
_PHRASES_PER_FOLD = 2**18
_PHRASES_PER_SORT = 2**13
_KEY_RANGES = 16
_SCREENED_BYTES_PER_SHARD = 2**24
_SORTED_BYTES_PER_SHARD = 2**22
# Fixed size of the table that flags hot triggers. False positives do not affect the result.
_HOT_TRIGGER_SLOTS = 2**20

Reducer = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def mark_repeats(
    docs: DataFrame, min_bytes: int = DEFAULT_MIN_BYTES, crowd: int = 2**14
) -> DataFrame:
    """Return each input ``row`` with the ``spans`` of UTF-8 bytes that repeat an earlier document.

    A byte repeats if it lies in a substring of ``min_bytes`` that also occurs in a document with a
    smaller id. Spans are maximal, sorted, and cover ``[start, end)``. Substrings never cross
    documents and are matched against the original input. Shorter or null texts have no spans. Rows
    with the same id are not matched against each other, and rows with a null id are never matched.

    To limit skew, windows of a trigger occurring over ``crowd`` times are spread across all shards.
    """
    if not 8 <= min_bytes <= 500:
        raise ValueError("min_bytes must be from 8 to 500")
    limit_arrow_batch_size(docs.sparkSession)
    variant = F.hash(text_or_empty()).alias("variant")
    texts = select_id_and_text(docs).filter(F.col("doc_id").isNotNull())
    candidates, hot_triggers = _find_candidate_ranges(texts, min_bytes, crowd)
    repeats = store(
        _find_repeated_spans(
            texts.select("*", variant), candidates, hot_triggers, min_bytes
        )
    )
    rows = wrap_rows(docs, F.col("doc_id").cast("long").alias("doc_id"), variant)
    joined_df = lookup_join(
        rows, repeats, ["doc_id", "variant"], "left", size=estimate_table_bytes(repeats)
    )
    spans = F.arrays_zip(F.col("starts").alias("start"), F.col("ends").alias("end"))
    return joined_df.select("row", F.coalesce(spans, F.array()).alias("spans"))


def remove_repeats(docs: DataFrame, min_bytes: int = DEFAULT_MIN_BYTES) -> DataFrame:
    """Remove the spans found by ``mark_repeats`` from each row's ``text``.

    Partially covered characters are removed entirely, so texts stay valid UTF-8. Rows whose entire
    text is removed are dropped. Null and empty texts are left unchanged.
    """
    has_repeats = F.size("spans") > 0
    deduped_text = remove_spans(
        F.col("row.text"), F.col("spans"), whole_characters=True
    ).cast("string")
    text = F.when(has_repeats, deduped_text).otherwise(F.col("row.text"))
    deduped_df = mark_repeats(docs, min_bytes).select(
        "row", "spans", text.alias("text")
    )
    filtered_df = deduped_df.filter(~has_repeats | (F.col("text") != ""))
    return filtered_df.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def remove_spans(text: Column, spans: Column, whole_characters: bool = False) -> Column:
    """Return the bytes of ``text`` that lie outside ``spans``."""

    def strip_spans(raw: Column) -> Column:
        def align_to_boundary(offset: Column, step: int) -> Column:
            positions = [offset + step * i for i in range(4 if whole_characters else 1)]
            continuation_flags = (
                F.substring(raw, pos + 1, 1).between(b"\x80", b"\xbf")
                for pos in positions
            )
            return F.coalesce(
                *(
                    F.when(~flag, pos)
                    for flag, pos in zip(continuation_flags, positions)
                ),
                offset,
            )

        def extract_segment(start: Column, end: Column) -> Column:
            start = align_to_boundary(start, 1)
            end = align_to_boundary(end, -1)
            return F.substring(raw, start + 1, end - start).cast("string")

        starts = F.array_prepend(spans.end, 0)
        ends = F.array_append(spans.start, F.length(raw))
        return F.array_join(F.zip_with(starts, ends, extract_segment), "").cast(
            "binary"
        )

    return evaluate_once(F.coalesce(text, F.lit("")).cast("binary"), strip_spans)


def _find_candidate_ranges(
    texts: DataFrame, window_size: int, crowd: int
) -> tuple[DataFrame, np.ndarray]:
    """Return the ranges whose triggers occur in multiple documents, and the hot trigger table."""
    size = F.octet_length("text")
    n_shards = _shard_count(texts, size, _SCREENED_BYTES_PER_SHARD)
    full_range_cols = {
        "variant": F.lit(0),
        "starts": F.array(F.lit(0)),
        "ends": F.array(size),
    }

    def reduce_triggers(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Resolve all occurrences of a shared trigger; keep the first pending to represent them."""
        records, starts, counts = _group_occurrences(records, window_size)
        ids = records["doc_id"]
        is_shared = np.minimum.reduceat(ids, starts) != np.maximum.reduceat(ids, starts)
        records["weight"][starts[is_shared]] = np.add.reduceat(
            records["weight"], starts
        )[is_shared]
        is_resolved = np.repeat(is_shared, counts)
        is_pending = ~is_resolved
        is_pending[starts] = True
        return records[is_resolved], records[is_pending]

    @releasing
    def map_partition(batches: Batches) -> Batches:
        for data, origins, phrases in _parse_ranges(batches, window_size):
            hashes = hash_ranges(
                data, phrases.start + phrases.lead, trigger_length(window_size)
            )
            resolved, pending = reduce_triggers(
                _build_occurrences(
                    _OCCURRENCE_DTYPE, origins, phrases, hashes, n_shards, window_size
                )
            )
            yield pack_blocks(
                np.concatenate(
                    [pending, _merge_spans(resolved, n_shards, _OCCURRENCE_DTYPE)]
                ),
                n_shards,
            )

    def process_shard(shard: Records) -> Batches:
        for resolved, pending in _reduce_shard(
            shard, _OCCURRENCE_DTYPE, reduce_triggers
        ):
            spans = pack_blocks(_merge_spans(resolved, n_shards), n_shards)
            hot_keys = np.concatenate(
                [bucket["key"][bucket["weight"] > crowd] for bucket in pending]
            )
            slots = hot_keys % _HOT_TRIGGER_SLOTS
            tables = [pa.table(spans), pa.table({"slot": slots.astype(np.int32)})]
            yield from pa.concat_tables(tables, promote_options="default").to_batches()

    blocks = texts.withColumns(full_range_cols).mapInArrow(map_partition, BLOCK_SCHEMA)
    results_df = store(
        map_shards(
            blocks,
            n_shards,
            _OCCURRENCE_DTYPE,
            process_shard,
            f"{BLOCK_SCHEMA}, slot int",
        )
    )
    hot_triggers = np.zeros(_HOT_TRIGGER_SLOTS, bool)
    hot_triggers[
        results_df.select("slot").dropna().distinct().toArrow()["slot"].to_numpy()
    ] = True
    spans = _spans_by_document(results_df.drop("slot").dropna(), n_shards)
    return store(spans.drop("variant")), hot_triggers


def _find_repeated_spans(
    texts: DataFrame, candidates: DataFrame, hot_triggers: np.ndarray, window_size: int
) -> DataFrame:
    """Find each document's repeated spans within its candidate ranges."""
    sizes = F.zip_with("starts", "ends", lambda start, end: end - start)
    size = F.aggregate(sizes, F.lit(0), lambda acc, x: acc + x)
    n_shards = _shard_count(candidates, size, _SORTED_BYTES_PER_SHARD)
    width = context_length(window_size)
    # ``content`` holds a phrase's lead, its window count and the bytes of its windows.
    dtype = [*_OCCURRENCE_DTYPE, ("content", "u1", 2 + width)]
    hot_triggers = texts.sparkSession.sparkContext.broadcast(hot_triggers)

    def reduce_phrases(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Resolve equal phrases outside the earliest document as repeats; safe on partial data."""
        records, starts, counts = _group_occurrences(records, window_size)
        is_duplicate = _exceeds_group_min(records["doc_id"], starts, counts)
        return records[is_duplicate], records[~is_duplicate]

    def build_phrase_records(
        data: np.ndarray, origins: dict, phrases: PrefixFreeParse, hashes: np.ndarray
    ) -> np.ndarray:
        records = _build_occurrences(
            dtype, origins, phrases, hashes, n_shards, window_size
        )
        records["content"][:, 0], records["content"][:, 1] = (
            phrases.lead,
            phrases.windows,
        )
        records["content"][:, 2:] = extract_padded_ranges(
            data, phrases.start, records["size"], width
        )
        resolved, records = reduce_phrases(records)
        return np.concatenate([records, _merge_spans(resolved, n_shards, dtype)])

    @releasing
    def map_partition(batches: Batches) -> Batches:
        for data, origins, parsed in _parse_ranges(batches, window_size):
            for phrases, hashes in _assign_shuffle_keys(
                data, parsed, hot_triggers.value, window_size
            ):
                yield pack_blocks(
                    build_phrase_records(data, origins, phrases, hashes), n_shards
                )

    def process_shard(shard: Records) -> Batches:
        for resolved, pending in _reduce_shard(shard, dtype, reduce_phrases):
            yield pack_blocks(_merge_spans(resolved, n_shards), n_shards)
        spans = [np.zeros(0, _SPAN_DTYPE)]
        for bucket in pending:
            counts = find_runs(mark_run_starts(bucket["key"]))[1]
            offsets = counts_to_offsets(counts)
            for chunk in slices_by_size(counts, _PHRASES_PER_SORT):
                spans.append(
                    _repeated_windows(
                        bucket[offsets[chunk.start] : offsets[chunk.stop]], window_size
                    )
                )
        yield pack_blocks(_merge_spans(np.concatenate(spans), n_shards), n_shards)

    candidate_texts = lookup_join(
        texts, candidates, ["doc_id"], size=estimate_table_bytes(candidates)
    )
    blocks = candidate_texts.mapInArrow(map_partition, BLOCK_SCHEMA)
    return _spans_by_document(
        map_shards(blocks, n_shards, dtype, process_shard, BLOCK_SCHEMA), n_shards
    )


def _assign_shuffle_keys(
    data: np.ndarray,
    phrases: PrefixFreeParse,
    hot_triggers: np.ndarray,
    window_size: int,
) -> Iterator[tuple[PrefixFreeParse, np.ndarray]]:
    """Key phrases by trigger hash; split hot-trigger phrases into individually hashed windows."""
    hashes = hash_ranges(
        data, phrases.start + phrases.lead, trigger_length(window_size)
    )
    is_hot = hot_triggers[hashes % _HOT_TRIGGER_SLOTS]
    split_counts = np.where(is_hot, phrases.windows, 1)
    for chunk in slices_by_size(split_counts, _PHRASES_PER_FOLD):
        phrase_idx, offset = expand_runs(split_counts[chunk])
        phrase_idx += chunk.start
        text_idx, start, lead, window_counts = (field[phrase_idx] for field in phrases)
        is_split = is_hot[phrase_idx]
        shuffle_keys = hashes[phrase_idx]
        shuffle_keys[is_split] = hash_ranges(
            data, (start + offset)[is_split], window_size
        )
        yield PrefixFreeParse(
            text_idx,
            start + offset,
            lead - offset,
            np.where(is_split, 1, window_counts),
        ), shuffle_keys


def _repeated_windows(phrases: np.ndarray, window_size: int) -> np.ndarray:
    """Return one span per phrase with repeated windows, which overlap as all cover its trigger."""
    leads, window_counts = phrases["content"][:, :2].T.astype(np.int64)
    order = order_suffixes(
        np.ascontiguousarray(phrases["content"][:, 2:]),
        leads,
        window_counts,
        window_size,
    )
    is_duplicate = _exceeds_group_min(
        phrases["doc_id"][order.phrase], *find_runs(order.differs)
    )
    repeat_mask = np.zeros((len(phrases), window_counts.max()), bool)
    repeat_mask[order.phrase[is_duplicate], order.offset[is_duplicate]] = True
    first = repeat_mask.argmax(axis=1)
    stop = window_counts.max() - repeat_mask[:, ::-1].argmax(axis=1)
    spans = _to_spans(phrases)
    spans["start"] += first
    spans["size"] -= first + window_counts - stop
    return spans[repeat_mask.any(axis=1)]


def _to_spans(records: np.ndarray) -> np.ndarray:
    return records[[name for name, _ in _SPAN_DTYPE]].astype(_SPAN_DTYPE)


def _exceeds_group_min(
    ids: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    return ids > np.repeat(np.minimum.reduceat(ids, starts), counts)


def _parse_ranges(
    batches: Batches, window_size: int
) -> Iterator[tuple[np.ndarray, dict[str, np.ndarray], PrefixFreeParse]]:
    """Parse the ranges of each ``text`` given by ``starts`` and ``ends``, in bounded chunks.

    Yields the bytes, the origin of each fragment, and the parsed phrases. A long range is split
    into fragments that overlap just enough for each window to fit within one.
    """
    for batch in batches:
        texts = to_text_buffer(batch["text"])
        starts, ends = (
            np.asarray(batch[n].flatten(), np.int64) for n in ("starts", "ends")
        )
        rows = expand_runs(batch["starts"].value_lengths().to_numpy())[0]
        # Texts with the same id share candidate ranges, which may overrun the shorter text.
        ends = np.minimum(ends, np.diff(texts.offsets)[rows])
        range_idx, fragment_idx = expand_runs(
            np.maximum((ends - starts - window_size) // _BATCH_BYTES + 1, 0)
        )
        rows, starts = rows[range_idx], starts[range_idx] + fragment_idx * _BATCH_BYTES
        sizes = np.minimum(ends[range_idx] - starts, _BATCH_BYTES + window_size - 1)
        for chunk in slices_by_size(sizes, _BATCH_BYTES):
            ranges = zip(
                (texts.offsets[rows[chunk]] + starts[chunk]).tolist(),
                sizes[chunk].tolist(),
            )
            data = np.concatenate(
                [texts.data[start : start + size] for start, size in ranges]
            )
            offsets = counts_to_offsets(sizes[chunk])
            origins = {
                name: batch[name].to_numpy()[rows[chunk]]
                for name in ("doc_id", "variant")
            }
            origins["start"] = starts[chunk] - offsets[:-1]
            phrases = parse_phrases(TextBuffer(data, offsets), window_size)
            for first in range(0, len(phrases.start), _PHRASES_PER_FOLD):
                yield data, origins, PrefixFreeParse(
                    *(f[first : first + _PHRASES_PER_FOLD] for f in phrases)
                )


def _build_occurrences(
    dtype: list,
    origins: dict,
    phrases: PrefixFreeParse,
    hashes: np.ndarray,
    n_shards: int,
    window_size: int,
) -> np.ndarray:
    records = np.zeros(len(hashes), dtype)
    for name, values in origins.items():
        records[name] = values[phrases.text]
    records["start"] += phrases.start
    records["size"], records["weight"] = phrases.windows + window_size - 1, 1
    records["shard"], records["key"] = (hashes >> 32) % n_shards, hashes.astype(
        np.uint32
    )
    return records


def _group_occurrences(
    records: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort occurrences by key and return them with the start and length of each run of equal ones.

    A text with a short period has a trigger at almost every byte, so consecutive equal occurrences
    at most one window apart are merged into a single longer one.
    """
    records = records.take(stable_argsort(records["key"]))
    is_group_start = mark_run_starts(records["key"], records["shard"])
    if "content" in records.dtype.names:
        is_group_start[1:] |= (records["content"][1:] != records["content"][:-1]).any(
            axis=1
        )
    gaps = np.diff(records["start"], prepend=0)
    is_span_start = (
        is_group_start
        | mark_run_starts(records["doc_id"], records["variant"])
        | (gaps < 0)
        | (gaps > window_size)
    )
    run_starts = np.flatnonzero(is_span_start)
    ends = np.maximum.reduceat(records["start"] + records["size"], run_starts)
    records = records.take(run_starts)
    records["size"] = ends - records["start"]
    return records, *find_runs(is_group_start[run_starts])


def _reduce_shard(
    shard: Records, dtype: list, fold: Reducer
) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Reduce a shard batch by batch, yielding newly resolved spans and all pending records.

    ``fold`` copies its input several times, so pending records are stored and reduced by key range.
    """
    pending = [np.zeros(0, dtype)] * _KEY_RANGES
    for records in shard:
        is_pending = records["weight"] != 0
        bucket_ids = (records["key"] // (2**32 // _KEY_RANGES)).astype(np.uint8)
        spans = [_to_spans(records[~is_pending])]
        for bucket_id in range(_KEY_RANGES):
            incoming = records.compress(is_pending & (bucket_ids == bucket_id))
            if len(incoming):
                resolved, pending[bucket_id] = fold(
                    np.concatenate([pending[bucket_id], incoming])
                )
                spans.append(_to_spans(resolved))
        spans = np.concatenate(spans)
        yield spans, pending


def _merge_spans(
    records: np.ndarray, n_shards: int, dtype: list = _SPAN_DTYPE
) -> np.ndarray:
    """Merge overlapping or adjacent records into sorted spans, sharded by document id."""
    order = np.lexsort([records[name] for name in ("start", "variant", "doc_id")])
    ids, variants, starts, sizes = (records[name][order] for name, _ in _SPAN_DTYPE[:4])
    # Offset each text far past the previous one so that spans never merge across texts.
    global_starts = (np.cumsum(mark_run_starts(ids, variants)) << 32) + starts
    max_ends = np.maximum.accumulate(global_starts + sizes)
    run_starts, counts = find_runs(global_starts > np.concatenate([[0], max_ends])[:-1])
    merged = np.zeros(len(run_starts), dtype)
    merged["doc_id"], merged["variant"] = ids[run_starts], variants[run_starts]
    merged["start"], merged["size"] = (
        starts[run_starts],
        max_ends[run_starts + counts - 1] - global_starts[run_starts],
    )
    merged["shard"] = mix64(ids[run_starts].view(np.uint64)) % n_shards
    return merged


def _spans_by_document(blocks: DataFrame, n_shards: int) -> DataFrame:
    """Group span blocks into one row per text, with the ``starts`` and ``ends`` of merged spans."""

    def aggregate_spans(shard: Records) -> Batches:
        spans = np.zeros(0, _SPAN_DTYPE)
        for records in shard:
            spans = _merge_spans(np.concatenate([spans, records]), n_shards)
        run_starts, counts = find_runs(
            mark_run_starts(spans["doc_id"], spans["variant"])
        )
        bounds = {
            "starts": spans["start"].copy(),
            "ends": spans["start"] + spans["size"],
        }
        list_cols = {
            n: pa.ListArray.from_arrays(counts_to_offsets(counts), v)
            for n, v in bounds.items()
        }
        yield pa.record_batch(
            {n: spans[n][run_starts] for n in ("doc_id", "variant")} | list_cols
        )

    schema = "doc_id long, variant int, starts array<int>, ends array<int>"
    return map_shards(blocks, n_shards, _SPAN_DTYPE, aggregate_spans, schema)


def _shard_count(rows: DataFrame, size: Column, bytes_per_shard: int) -> int:
    total_bytes = rows.agg(F.sum(size)).first()[0] or 0
    return max(shuffle_partitions(rows.sparkSession), total_bytes // bytes_per_shard)
