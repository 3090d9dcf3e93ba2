"""Exact top-k inner product search with term-at-a-time scoring.

Queries and candidates are sparse integer vectors. Both are hash-partitioned into blocks of bounded
size, and each pair of blocks (a tile) is one unit of work, so neither side has to fit in memory or
be broadcast. Each tile builds an inverted index of its candidates, accumulates the weighted
postings of every query term into dense score arrays, and selects the top k with a partial sort.
Only those results are shuffled again, to be merged per query.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logvigil.llm.arrays import mark_run_starts, expand_runs, find_runs
from logvigil.llm.words import index_range
from logvigil.sources.scratch import store

_QUERIES_PER_PASS = 128


class InvertedIndex(NamedTuple):
    """Posting lists (row indices and weights) by term, the row count and the maximum row norm."""

    lists: dict[int, tuple[np.ndarray, np.ndarray]]
    rows: int
    norm: float


def quantise(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """Convert each dense ``embedding`` to the ``terms`` and ``weights`` of ``floor(scale * x)``.

    Zeros are omitted, so vectors may differ in length or be empty. A vector that is null, or has
    a null or non-finite component, is dropped. Weights are clipped to the 64-bit range.
    """
    embedding = F.col("embedding").cast("array<double>")
    is_valid = F.forall(embedding, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    dense_df = vectors.filter(is_valid).select(
        "vec_id", F.transform(embedding, lambda x: F.floor(x * scale)).alias("dense")
    )
    dense = F.col("dense")
    terms = F.filter(
        index_range(F.lit(0), F.size(dense)), lambda term: dense[term] != 0
    )
    weights = F.filter(dense, lambda value: value != 0)
    return dense_df.select("vec_id", terms.alias("terms"), weights.alias("weights"))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    query_block_size: int = 2_048,
    candidate_block_size: int = 4_096,
) -> DataFrame:
    """Return the top ``k`` candidates per query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id``, distinct ``terms`` and their integer ``weights``. Every candidate
    is scored, even if it shares no term, except those with the query's own id. Ranks start at 1,
    ties go to the smaller id, and scores are clipped to the 64-bit range. Rows with a null id are
    ignored. Duplicate candidates each take a rank. Duplicate queries are deduplicated, and
    different vectors with the same id are searched separately.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries, candidates = store(_deduplicate_vectors(queries)), store(
        _deduplicate_vectors(candidates)
    )
    grid_rows = -(-queries.count() // query_block_size) or 1
    grid_cols = -(-candidates.count() // candidate_block_size) or 1

    def assign_tiles(
        df: DataFrame, blocks: int, fanout: int, stride: int, step: int
    ) -> DataFrame:
        first_tile = F.pmod("key", F.lit(blocks)) * stride
        tiles = F.sequence(first_tile, first_tile + (fanout - 1) * step, F.lit(step))
        return df.withColumn("tile", F.explode(tiles))

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return _search_tile(queries, candidates, k)

    tile_results = (
        assign_tiles(queries, grid_rows, grid_cols, grid_cols, 1)
        .groupBy("tile")
        .cogroup(
            assign_tiles(candidates, grid_cols, grid_rows, 1, grid_cols).groupBy("tile")
        )
        .applyInArrow(
            search, "key long, query_id long, vec_id long, copies long, score long"
        )
    )
    exploded_ids = F.explode(
        F.array_repeat("vec_id", F.least("copies", F.lit(k)).cast("int"))
    )
    rank_window = Window.partitionBy("query_id", "key").orderBy(
        F.desc("score"), "vec_id"
    )
    return (
        tile_results.withColumn("vec_id", exploded_ids)
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Deduplicate rows, adding a count of ``copies`` and a hash ``key`` for block assignment."""

    def to_longs(name: str) -> Column:
        return F.coalesce(F.col(name).cast("array<long>"), F.array()).alias(name)

    return (
        vectors.filter(F.col("vec_id").isNotNull())
        .groupBy(
            F.col("vec_id").cast("long").alias("vec_id"),
            to_longs("terms"),
            to_longs("weights"),
        )
        .agg(F.count("*").alias("copies"))
        .withColumn("key", F.xxhash64("vec_id", "terms", "weights"))
    )


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    index = _build_inverted_index(candidates)
    results = [np.zeros((3, 0), np.int64)]
    for start in range(0, len(queries) if len(candidate_ids) else 0, _QUERIES_PER_PASS):
        scores = _accumulate_scores(
            _build_inverted_index(queries.slice(start, _QUERIES_PER_PASS)), index
        )
        is_eligible = (
            query_ids[start : start + _QUERIES_PER_PASS, None] != candidate_ids
        )
        query_idx, cand_idx = _select_top_k(scores, is_eligible, candidate_ids, k)
        results.append(
            np.stack([start + query_idx, cand_idx, scores[query_idx, cand_idx]])
        )
    query_idx, cand_idx, top_scores = np.concatenate(results, axis=1)
    return pa.table(
        {
            "key": queries["key"].take(query_idx),
            "query_id": query_ids[query_idx],
            "vec_id": candidate_ids[cand_idx],
            "copies": candidates["copies"].take(cand_idx),
            "score": top_scores,
        }
    )


def _build_inverted_index(vectors: pa.Table) -> InvertedIndex:
    terms, weights = (vectors[name].combine_chunks() for name in ("terms", "weights"))
    rows = expand_runs(terms.value_lengths().to_numpy())[0]
    terms, weights = terms.flatten().to_numpy(), weights.flatten().to_numpy()
    order = np.argsort(terms, kind="stable")
    starts = find_runs(mark_run_starts(terms[order]))[0]
    term_groups = zip(terms[order[starts]].tolist(), np.split(order, starts[1:]))
    squared_norms = np.bincount(rows, np.square(weights, dtype=float), 1)
    postings = {
        term: (rows[indices], weights[indices]) for term, indices in term_groups
    }
    return InvertedIndex(postings, len(vectors), float(np.sqrt(squared_norms.max())))


def _accumulate_scores(queries: InvertedIndex, index: InvertedIndex) -> np.ndarray:
    """Compute query-by-candidate scores in the narrowest integer type that cannot overflow."""
    bound = 1.001 * queries.norm * index.norm
    dtype = next(
        (t for t in (np.int16, np.int32, np.int64) if bound < np.iinfo(t).max), object
    )
    scores = np.zeros((index.rows, queries.rows), dtype)
    for term in queries.lists.keys() & index.lists.keys():
        (query_idx, query_weights), (cand_idx, weights) = (
            queries.lists[term],
            index.lists[term],
        )
        if 8 * len(query_idx) < queries.rows:
            cells = np.ix_(cand_idx, query_idx)
            factors = query_weights.astype(dtype)
        else:
            # When many queries share a term, updating whole rows of scores is faster.
            cells = cand_idx
            factors = np.zeros(queries.rows, dtype)
            factors[query_idx] = query_weights.astype(dtype)
        scores[cells] += weights.astype(dtype)[:, None] * factors
    if dtype is object:
        scores = scores.clip(np.iinfo(np.int64).min, np.iinfo(np.int64).max).astype(
            np.int64
        )
    return np.ascontiguousarray(scores.T)


def _select_top_k(
    scores: np.ndarray, is_eligible: np.ndarray, candidate_ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate indices of each query's top ``k`` eligible scores."""
    kth = max(len(candidate_ids) - k, 0)
    cutoffs = np.partition(
        np.where(is_eligible, scores, np.iinfo(scores.dtype).min), kth
    )[:, [kth]]
    query_idx, cand_idx = np.nonzero((scores >= cutoffs) & is_eligible)
    order = np.lexsort(
        (candidate_ids[cand_idx], ~scores[query_idx, cand_idx], query_idx)
    )
    selected = order[expand_runs(find_runs(mark_run_starts(query_idx))[1])[1] < k]
    return query_idx[selected], cand_idx[selected]
