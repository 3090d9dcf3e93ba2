"""Token counts and token ids for whole texts, using batch encoding in Arrow UDFs.

The texts of an Arrow batch form one contiguous buffer. It is split into encoding batches of equal
byte size, so tokenizer calls stay balanced for a million short texts or a single huge one.
Splits occur only at safe boundaries, which no token can cross. Since every word starts at one, each
batch is reduced to its distinct words, and only cache misses are sent to the tokenizer.
"""

import json
import os
import pickle
from collections.abc import Iterator
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from logvigil.llm.arrays import (
    TextBuffer,
    as_binary,
    to_text_buffer,
    counts_to_offsets,
    text_batches,
)
from logvigil.llm.corpus import select_id_and_text
from logvigil.llm.memory import limit_arrow_batch_size

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")

_BATCH_BYTES = 2**20
_CALL_BYTES = 2**16
_SEGMENTS_PER_STRING = 128
_CACHE_BYTES = 32 * 2**20
_CACHE_PAGES = 32

# Lookup table of the byte pairs that can end a UTF-8 encoded whitespace character.
_ENDS_WHITESPACE = np.zeros((256, 256), bool)
for _space in (chr(code).encode() for code in range(0x3001) if chr(code).isspace()):
    _ENDS_WHITESPACE[_space[-2] if len(_space) > 1 else slice(None), _space[-1]] = True


class _CachePage(NamedTuple):
    """One page of the cache: segments, their token ids as bytes, and their usage counts."""

    segments: pa.Array
    ids: pa.Array
    uses: np.ndarray

    @property
    def nbytes(self) -> int:
        return self.segments.nbytes + self.ids.nbytes


class Encoder:
    """A serializable encoder for a ``tokenizers`` (.json) or ``sentencepiece`` (.model) file.

    Output matches the underlying library, without added special tokens, truncation or padding.
    Invalid UTF-8 bytes are treated as replacement characters. Safe boundaries are only known for
    byte-level tokenizers; other tokenizers receive whole texts.
    """

    def __init__(
        self,
        path: str,
        batch_bytes: int = _BATCH_BYTES,
        cache_bytes: int = _CACHE_BYTES,
    ):
        self._model = Path(path).read_bytes()
        self._is_json = Path(path).suffix == ".json"
        self._token_bytes = (
            _token_bytes(json.loads(self._model)) if self._is_json else None
        )
        self._batch_bytes = batch_bytes
        self._memo_bytes = cache_bytes
        self._library = None
        self._memo: list[_CachePage] = []

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        counts = np.zeros(len(texts), np.int64)
        for batch_counts, _, _ in self._encoded_batches(texts):
            counts += batch_counts
        return counts

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        counts = np.zeros(len(texts), np.int64)
        chunks = [np.empty(0, np.uint8)]
        for batch_counts, ids, indices in self._encoded_batches(texts):
            counts += batch_counts
            chunks.append(to_text_buffer(ids.take(indices)).data)
        return np.concatenate(chunks).view(ID_TYPE), counts

    def _encoded_batches(self, texts: pa.Array) -> Iterator[tuple]:
        """Yield each batch's token counts per text, the token ids of its distinct segments,
        and the dictionary index of each segment.
        """
        buffer = to_text_buffer(_ensure_valid_utf8(texts))
        for edges in self._batches(buffer):
            segments = as_binary(buffer.data, edges).dictionary_encode()
            ids = self._recall(segments.dictionary)
            indices = segments.indices.to_numpy()
            lengths = np.diff(to_text_buffer(ids).offsets) // ID_TYPE.itemsize
            token_offsets = counts_to_offsets(lengths[indices])
            counts = np.diff(
                token_offsets[edges.searchsorted(buffer.offsets.clip(max=edges[-1]))]
            )
            yield counts, ids, indices

    def _batches(self, buffer: TextBuffer) -> Iterator[np.ndarray]:
        """Yield the byte offsets of the segment boundaries in each batch."""
        data, offsets = buffer
        bounds = np.linspace(
            0, len(data), -(-len(data) // self._batch_bytes) + 1
        ).astype(np.int64)
        prev_end = 0
        for start, stop in zip(bounds[:-1] + 1, bounds[1:] + 1):
            is_edge = self._safe_boundaries(data, start, stop)
            is_edge[offsets[(start <= offsets) & (offsets < stop)] - start] = True
            edges = np.concatenate([[prev_end], start + np.flatnonzero(is_edge)])
            if len(edges) > 1:
                prev_end = edges[-1]
                yield edges

    def _safe_boundaries(self, data: np.ndarray, low: int, high: int) -> np.ndarray:
        """Return a mask of the spaces and line feeds in a range that do not follow whitespace."""
        mask = np.zeros(high - low, bool)
        if self._token_bytes is not None:
            pos = low + np.flatnonzero(
                (data[low:high] == ord(" ")) | (data[low:high] == ord("\n"))
            )
            mask[pos - low] = ~_ENDS_WHITESPACE[
                data[np.maximum(pos - 2, 0)], data[pos - 1]
            ]
        return mask

    def _recall(self, segments: pa.Array) -> pa.Array:
        """Look up the token ids of distinct segments as bytes, encoding and caching any misses.

        The hash table is built on the batch only. Cache pages probe it in turn, without a copy.
        """
        if sum(page.nbytes for page in self._memo) > self._memo_bytes:
            self._forget_rare()
        cached_segments = pa.chunked_array(
            [page.segments for page in self._memo], segments.type
        )
        matches = pc.index_in(cached_segments, value_set=segments)
        is_miss = np.ones(len(segments), bool)
        indices = []
        ids = []
        for page in self._memo:
            chunk = matches[: len(page.uses)].combine_chunks()
            matches = matches[len(page.uses) :]
            hits = pc.indices_nonzero(chunk.is_valid())
            page.uses[hits.to_numpy()] += 1
            indices.append(chunk.take(hits).to_numpy())
            ids.append(page.ids.take(hits))
            is_miss[indices[-1]] = False
        misses = segments.filter(is_miss)
        indices.append(np.flatnonzero(is_miss))
        ids.append(self._encode(misses))
        self._memorise(_CachePage(misses, ids[-1], np.ones(len(misses), np.float32)))
        return pa.concat_arrays(ids).take(np.argsort(np.concatenate(indices)))

    def _memorise(self, page: _CachePage) -> None:
        if self._memo and self._memo[-1].nbytes < self._memo_bytes // _CACHE_PAGES:
            segments, ids, uses = zip(self._memo.pop(), page)
            page = _CachePage(
                pa.concat_arrays(segments), pa.concat_arrays(ids), np.concatenate(uses)
            )
        self._memo.append(page)

    def _forget_rare(self) -> None:
        pages, self._memo = self._memo, []
        median_uses = np.median(np.concatenate([page.uses for page in pages]))
        while pages:
            segments, ids, uses = pages.pop()
            hot_idx = np.flatnonzero(uses > median_uses)
            self._memorise(
                _CachePage(segments.take(hot_idx), ids.take(hot_idx), uses[hot_idx] / 2)
            )

    def _encode(self, segments: pa.Array) -> pa.Array:
        """Encode each segment and return its token ids as bytes.

        The tokenizer has per-string overhead, so segments that meet at a safe boundary are encoded
        as one string and split again using the byte lengths of their tokens.
        """
        data, offsets = to_text_buffer(segments)
        merge_mask = self._safe_boundaries(data, 0, len(data) + 1)[offsets]
        merge_mask[::_SEGMENTS_PER_STRING] = False
        strings = as_binary(data, offsets[~merge_mask]).cast(pa.large_string())
        chunks, counts = [np.empty(0, ID_TYPE)], []
        for rows in text_batches(_CALL_BYTES, strings):
            encoded = self._call_library(strings[rows].to_pylist())
            chunks.append(np.fromiter(chain.from_iterable(encoded), ID_TYPE))
            counts += map(len, encoded)
        ids = np.concatenate(chunks)
        if merge_mask.any():
            token_offsets = counts_to_offsets(self._token_bytes[ids]).searchsorted(
                offsets
            )
        else:
            token_offsets = counts_to_offsets(counts)
        return as_binary(ids.view(np.uint8), token_offsets * ID_TYPE.itemsize)

    def _call_library(self, strings: list[str]) -> list[list[int]]:
        """Encode a batch on a single thread, since each task has one core."""
        if not self._is_json:
            self._library = self._library or SentencePieceProcessor(
                model_proto=self._model
            )
            return self._library.encode(strings, num_threads=1)
        if self._library is None:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._library = Tokenizer.from_buffer(self._model)
            self._library.no_truncation()
            self._library.no_padding()
        encodings = self._library.encode_batch_fast(strings, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


class _PickleByValue:
    """Unpickles as the wrapped value, including its class, which a broadcast only sends by name."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_encoder(spark: SparkSession, tokenizer: str | None = None) -> Broadcast:
    """Broadcast an encoder for a tokenizer file, by default the one in ``$TOKENIZER_DIR``.

    Broadcasting lets a worker reuse the encoder and its cache across tasks.
    """
    limit_arrow_batch_size(spark)
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return spark.sparkContext.broadcast(_PickleByValue(Encoder(path)))


def count_tokens(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for every row, without a shuffle.

    Null and empty texts count as zero. Rows with null or duplicate ids are counted like any other.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer)

    @F.arrow_udf("long")
    def token_count(texts: pa.Array) -> pa.Array:
        return pa.array(encoder.value.lengths(texts))

    return select_id_and_text(docs).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        token_count("text").alias("n_tokens"),
    )


def _token_bytes(config: dict) -> np.ndarray | None:
    """Return byte lengths by token id, or None if the tokenizer may not respect safe boundaries."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    added_tokens = config.get("added_tokens") or []
    changes_text = (
        config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        or any(token["lstrip"] or token["rstrip"] for token in added_tokens)
        or any(char.isspace() for token in added_tokens for char in token["content"])
    )
    splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    vocabulary = model["vocab"] if isinstance(model["vocab"], dict) else {}
    if (
        changes_text
        or not splits_words
        or set(ByteLevel.alphabet()) - vocabulary.keys()
    ):
        return None
    sizes = {token_id: len(token) for token, token_id in vocabulary.items()}
    sizes |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.bincount(list(sizes), list(sizes.values())).astype(np.int32)


def _ensure_valid_utf8(texts: pa.Array) -> pa.Array:
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        raw = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in raw], pa.large_string()
        )
    return texts
