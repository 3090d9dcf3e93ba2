"""Prefix-free parsing and the suffix sorting built on it.

Follows Boucher et al., "Prefix-Free Parsing for Building Big BWTs" (2019). Certain short strings
are triggers, and a phrase runs from one trigger to the end of the next, which makes the phrase
suffixes prefix-free. Two suffixes of the text can therefore be compared by the remainder of their
phrases, which the dictionary's suffix array ranks once for all occurrences of a phrase. Ties are
broken by the parse suffixes that follow.

Here suffixes are only sorted by their first ``window_size`` bytes, called a window. A trigger is a
string whose minimum rolling hash lies at either end (a closed syncmer; Edgar, 2021), so every
window is guaranteed to contain a complete trigger. Equal windows thus have the same first trigger,
and the phrases of different triggers can be sorted independently in separate tasks.
"""

from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from logvigil.llm.arrays import (
    TextBuffer,
    as_binary,
    mark_run_starts,
    expand_runs,
    sliding_integers,
    counts_to_offsets,
)

_HASHED_BYTES = 4
# An odd multiplier near 2 ** 32 divided by the golden ratio.
_HASH_FACTOR = np.uint32(0x9E3779B1)


class PrefixFreeParse(NamedTuple):
    """Phrase occurrences, each covering the ``windows`` whose first trigger ends that phrase.

    The first window begins at byte ``start``, which is ``lead`` bytes before that trigger.
    """

    text: np.ndarray
    start: np.ndarray
    lead: np.ndarray
    windows: np.ndarray


class SuffixOrder(NamedTuple):
    """Sorted windows, identified by ``phrase`` and ``offset``; ``differs`` flags each new value."""

    phrase: np.ndarray
    offset: np.ndarray
    differs: np.ndarray


def trigger_length(window_size: int) -> int:
    """Return the maximum trigger length that guarantees a trigger in every window."""
    return (window_size + _HASHED_BYTES + 1) // 2


def context_length(window_size: int) -> int:
    """Return the maximum number of bytes that the windows of one phrase can cover."""
    return window_size + trigger_length(window_size) - _HASHED_BYTES - 1


def parse_phrases(texts: TextBuffer, window_size: int) -> PrefixFreeParse:
    """Assign every window that lies within a single text to exactly one phrase."""
    triggers = _find_triggers(texts.data, trigger_length(window_size))
    text_idx = expand_runs(np.diff(triggers.searchsorted(texts.offsets)))[0]
    first = np.maximum(
        np.concatenate([[0], triggers + 1])[:-1], texts.offsets[text_idx]
    )
    last = np.minimum(triggers, texts.offsets[text_idx + 1] - window_size)
    valid = first <= last
    return PrefixFreeParse(
        text_idx[valid],
        first[valid],
        (triggers - first)[valid],
        (last + 1 - first)[valid],
    )


def _find_triggers(data: np.ndarray, length: int) -> np.ndarray:
    if len(data) < length:
        return np.empty(0, np.int64)
    hashes = (
        sliding_integers(data, "<u4")[: len(data) - _HASHED_BYTES + 1] * _HASH_FACTOR
    )
    span = length - _HASHED_BYTES + 1
    minima, covered = hashes, 1
    while covered < span:
        step = min(covered, span - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return np.flatnonzero(
        (minima == hashes[: len(minima)]) | (minima == hashes[span - 1 :])
    )


def extract_padded_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Extract byte ranges as the rows of a zero-padded matrix."""
    padded = np.concatenate([data.ravel(), np.zeros(width, np.uint8)])
    masks = np.tri(width + 1, width, -1, np.uint8)
    return sliding_window_view(padded, width)[starts] * masks[lengths]


def order_suffixes(
    contexts: np.ndarray, leads: np.ndarray, window_counts: np.ndarray, window_size: int
) -> SuffixOrder:
    """Sort the windows of phrase occurrences; ``contexts`` has one row of bytes per occurrence."""
    n_phrases, width = contexts.shape
    row_starts = np.arange(n_phrases) * width
    trigger_len = trigger_length(window_size)

    # Build the dictionary and rank each of its suffixes that contains a complete trigger.
    phrases = extract_padded_ranges(
        contexts, row_starts, leads + trigger_len, window_size
    )
    entry_ids = _to_binary_array(phrases).dictionary_encode().indices.to_numpy()
    entry_rows = np.unique(entry_ids, return_index=True)[1]
    entry_idx, suffix_starts = expand_runs(leads[entry_rows] + 1)
    suffix_lengths = leads[entry_rows[entry_idx]] + trigger_len - suffix_starts
    suffix_ranks = _dense_ranks(
        extract_padded_ranges(
            phrases,
            entry_rows[entry_idx] * window_size + suffix_starts,
            suffix_lengths,
            window_size,
        )
    )

    # Build the parse's suffix array, comparing bytes from each trigger to the end of its windows.
    parse_suffixes = extract_padded_ranges(
        contexts,
        row_starts + leads,
        window_counts - 1 + window_size - leads,
        window_size,
    )
    parse_order = (
        pc.sort_indices(_to_binary_array(parse_suffixes)).to_numpy().astype(np.int64)
    )
    sorted_suffixes = parse_suffixes[parse_order]
    mismatch = np.column_stack(
        [sorted_suffixes[1:] != sorted_suffixes[:-1], np.ones(n_phrases - 1, bool)]
    )
    lcp = np.concatenate([[0], mismatch.argmax(axis=1)])
    # Row n assigns the same id to parse suffixes that are equal ignoring their last n bytes.
    prefix_ids = np.cumsum(
        lcp < window_size - np.arange(leads.max() + 1)[:, None], axis=1
    )

    # Combine the dictionary and parse ranks to sort the text's suffixes.
    parse_rank, offset = expand_runs(window_counts[parse_order])
    phrase_idx = parse_order[parse_rank]
    suffix_rank = suffix_ranks[
        counts_to_offsets(leads[entry_rows] + 1)[entry_ids[phrase_idx]] + offset
    ]
    order = np.argsort(suffix_rank * n_phrases + parse_rank)
    prefix_id = prefix_ids[leads[phrase_idx] - offset, parse_rank]
    return SuffixOrder(
        phrase_idx[order],
        offset[order],
        mark_run_starts(suffix_rank[order], prefix_id[order]),
    )


def _to_binary_array(matrix: np.ndarray):
    return as_binary(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _dense_ranks(matrix: np.ndarray) -> np.ndarray:
    """Return the dense rank of each row in lexicographic byte order."""
    return (
        pc.rank(_to_binary_array(matrix), tiebreaker="dense")
        .to_numpy()
        .astype(np.int64)
    )
