"""NumPy helpers for vectorized text processing on Arrow batches."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# SplitMix64 increment and multipliers.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_ROW_OVERHEAD_BYTES = 32


class TextBuffer(NamedTuple):
    """Contiguous buffer of texts, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Flattened, ordered words for a batch of texts, where text ``i`` has ``counts[i]`` words."""

    hashes: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray


def to_text_buffer(values: pa.Array) -> TextBuffer:
    """Return a view of an Arrow string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    data = np.frombuffer(data or b"", np.uint8)
    return TextBuffer(data[offsets[0] : offsets[-1]], offsets - offsets[0])


def as_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def slices_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_size``. An oversized item gets its own slice."""
    offsets = counts_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def text_batches(target_bytes: int, *columns: pa.Array) -> Iterator[slice]:
    """Split rows into slices of about ``target_bytes`` of text to bound task memory usage."""
    row_sizes = sum(np.diff(to_text_buffer(column).offsets) for column in columns)
    return slices_by_size(row_sizes + _ROW_OVERHEAD_BYTES, target_bytes)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_runs(run_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's run index and its position within that run."""
    run_ids = np.repeat(np.arange(len(run_lengths)), run_lengths)
    return run_ids, np.arange(len(run_ids)) - counts_to_offsets(run_lengths)[run_ids]


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous row in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def find_runs(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run, given a mask of run starts."""
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Compute a stable argsort of 32-bit keys with a single sort of packed (key, index) values."""
    packed = keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    return (np.sort(packed) & 0xFFFFFFFF).view(np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def sliding_integers(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return the integer starting at each byte offset, zero-padding past the end of the data."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,))


def hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Compute a 64-bit hash of each byte range. Ranges must be non-empty."""
    lengths = np.broadcast_to(lengths, starts.shape)
    chunk_counts = (lengths + 7) // 8
    range_ids, chunk_indices = expand_runs(chunk_counts)
    bytes_left = lengths[range_ids] - 8 * chunk_indices
    chunks = (
        sliding_integers(data, "<u8")[starts[range_ids] + 8 * chunk_indices]
        & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
    )
    chunk_hashes = mix64(chunks + bytes_left.view(np.uint64) * GOLDEN_GAMMA)
    return np.diff(
        np.cumsum(chunk_hashes)[np.cumsum(chunk_counts) - 1], prepend=np.uint64(0)
    )


def split_words(texts: TextBuffer) -> Words:
    """Tokenize on ASCII spaces and control characters. Word hashes are ASCII case-insensitive."""
    data, offsets = texts
    in_word = np.concatenate([[False], data > ord(" "), [False]])
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & in_word[1:])
    lengths = np.flatnonzero(is_boundary & in_word[:-1]) - starts
    hashes = hash_ranges(
        np.frombuffer(data.tobytes().lower(), np.uint8), starts, lengths
    )
    return Words(hashes, lengths, np.diff(np.searchsorted(starts, offsets)))


def count_ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, 48-bit hash and count of each distinct n-gram, sorted by text and hash.

    A text with fewer than ``n`` words yields one n-gram, or none if it has no words. Supports at
    most 65,536 texts.
    """
    text_ids, word_indices = expand_runs(words.counts)
    # Zero-pad between texts so that n-grams do not cross text boundaries.
    padded = np.zeros(len(text_ids) + n * (len(words.counts) + 1), np.uint64)
    positions = np.arange(len(text_ids)) + n * text_ids
    padded[positions] = words.hashes
    rolling_hashes = np.zeros(len(padded) - n, np.uint64)
    for offset in range(n):
        rolling_hashes = rolling_hashes * GOLDEN_GAMMA + padded[offset : offset - n]
    is_ngram_start = word_indices <= np.maximum(words.counts - n, 0)[text_ids]
    hashes = mix64(rolling_hashes[positions[is_ngram_start]]) >> 16
    keys = np.sort(text_ids[is_ngram_start].view(np.uint64) << 48 | hashes)
    run_starts, frequencies = find_runs(mark_run_starts(keys))
    return (
        (keys[run_starts] >> 48).view(np.int64),
        keys[run_starts] & _LOW_BYTE_MASKS[6],
        frequencies,
    )
