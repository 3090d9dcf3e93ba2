"""Signatures and exact computation for the probability Jaccard similarity of word shingles.

The measure follows Moulton and Jiang, "Maximally Consistent Sampling and the Jaccard Index of
Probability Distributions" (2018), and the signature follows Ertl, "ProbMinHash" (2020). A shingle
that occurs ``n`` times has weight ``1 + ln n``, so a frequently repeated line does not dominate
its text. For texts without repeats, the measure equals the plain Jaccard similarity.
"""

import hashlib
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from logvigil.llm.arrays import (
    GOLDEN_GAMMA,
    as_binary,
    to_text_buffer,
    count_ngrams,
    expand_runs,
    mix64,
    split_words,
    text_batches,
)
from logvigil.llm.memory import release_memory

_BATCH_BYTES = 2**19


class Shingles(NamedTuple):
    """The distinct shingles of a batch of texts, sorted by text and hash."""

    owners: np.ndarray
    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray


def sketch(text: Column, shingle_words: int, n_registers: int) -> Column:
    """Compute a ``signature`` (one byte per register) and a ``digest`` of the weighted shingles."""

    @F.arrow_udf("digest binary, signature binary")
    def probminhash(texts: pa.Array) -> pa.Array:
        digests = []
        signatures = np.zeros((len(texts), n_registers), np.uint8)
        for rows in text_batches(_BATCH_BYTES, texts):
            shingles = weighted_shingles(texts[rows], shingle_words)
            signatures[rows] = compute_signatures(shingles, n_registers)
            content = np.column_stack(
                [shingles.hashes, shingles.weights.view(np.uint64)]
            )
            digests += (
                hashlib.blake2b(content[start:end].tobytes(), digest_size=16).digest()
                for start, end in pairwise(shingles.offsets)
            )
        packed = as_binary(signatures.ravel(), np.arange(len(texts) + 1) * n_registers)
        fields = [pa.array(digests, pa.binary()), packed.cast(pa.binary())]
        release_memory()
        return pa.StructArray.from_arrays(fields, ["digest", "signature"])

    return probminhash(text)


def weighted_shingles(texts: pa.Array, shingle_words: int) -> Shingles:
    text_ids, hashes, frequencies = count_ngrams(
        split_words(to_text_buffer(texts)), shingle_words
    )
    offsets = text_ids.searchsorted(np.arange(len(texts) + 1))
    return Shingles(text_ids, hashes, 1 + np.log(frequencies), offsets)


def compute_signatures(shingles: Shingles, n_registers: int) -> np.ndarray:
    """Return a one-byte fingerprint of the earliest-arriving shingle for each text and register.

    Each shingle seeds a Poisson process whose rate is its weight, and each arrival is assigned to a
    random register. A shingle is pruned once its arrival time passes the maximum over its text's
    registers, as it can no longer update any. In a long text most are pruned after one arrival.
    """
    n_texts = len(shingles.offsets) - 1
    min_times = np.full(n_texts * n_registers, np.inf)
    signatures = np.zeros(n_texts * n_registers, np.uint8)
    text_ids = shingles.owners
    seeds = mix64(shingles.hashes)
    weights = shingles.weights
    last_times, n_draws = np.zeros(len(text_ids)), 0
    while len(text_ids):
        # Short texts have few shingles that each need many arrivals, so sample in growing batches.
        draw_idx = np.arange(n_draws, n_draws + max(1, n_draws // 4), dtype=np.uint64)
        n_draws += len(draw_idx)
        random_bits = mix64(seeds + draw_idx[:, None] * GOLDEN_GAMMA)
        intervals = -np.log(((random_bits >> 32).view(np.int64) + 0.5) / 2**32)
        times = last_times + np.cumsum(intervals, axis=0) / weights
        register_idx = text_ids * n_registers + (
            (random_bits & 0xFFFFFFFF) * n_registers >> 32
        ).view(np.int64)
        np.minimum.at(min_times, register_idx.ravel(), times.ravel())
        is_min = min_times[register_idx] == times
        signatures[register_idx[is_min]] = random_bits[is_min].astype(np.uint8)
        active = np.flatnonzero(
            times[-1] < min_times.reshape(n_texts, n_registers).max(axis=1)[text_ids]
        )
        text_ids = text_ids[active]
        seeds = seeds[active]
        weights = weights[active]
        last_times = times[-1, active]
    return signatures.reshape(n_texts, n_registers)


def exact_similarities(
    shingles: Shingles, query_idx: int, candidates: np.ndarray
) -> np.ndarray:
    """Compute the exact similarity of one text (weights ``x``) to each candidate (weights ``y``).

    This is the sum, over shared ``i``, of ``1 / sum(max(x[j] / x[i], y[j] / y[i]) for all j)``.
    Sorted by ``y / x``, the first term is the larger up to ``i`` and the second after it, so all
    inner sums follow from cumulative sums.
    """
    query_slice = slice(*shingles.offsets[query_idx : query_idx + 2])
    hashes = shingles.hashes[query_slice]
    x = shingles.weights[query_slice]
    if not len(hashes):
        return np.zeros(len(candidates))
    row, offset = expand_runs(
        shingles.offsets[candidates + 1] - shingles.offsets[candidates]
    )
    shingle_idx = shingles.offsets[candidates][row] + offset
    column = hashes.searchsorted(shingles.hashes[shingle_idx]) % len(hashes)
    is_shared = hashes[column] == shingles.hashes[shingle_idx]
    y = np.zeros((len(candidates), len(hashes)))
    y[row[is_shared], column[is_shared]] = shingles.weights[shingle_idx[is_shared]]

    order = np.argsort(y / x, axis=1)
    x = x[order]
    y = np.take_along_axis(y, order, axis=1)
    y_after = np.bincount(row, shingles.weights[shingle_idx], len(candidates))[
        :, None
    ] - y.cumsum(axis=1)
    terms = np.divide(
        x * y, x.cumsum(axis=1) * y + y_after * x, np.zeros_like(y), where=y > 0
    )
    return terms.sum(axis=1).round(12)
