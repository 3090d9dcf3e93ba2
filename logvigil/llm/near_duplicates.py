"""Clusters near duplicates with ProbMinHash, LSH, exact verification and connected components.

Exact duplicates are first collapsed into one node. Nodes whose signatures match on an entire band
share a bucket, and buckets with the same minimum node (the leader) form a group. The first pass
compares each member with its leader, which resolves large sets of near duplicates in linear time.
The second pass compares members still outside their group's largest cluster with all members of the
other clusters.

Pairs are never materialized as rows. Each group is partitioned into tiles of bounded size, where
signatures determine which texts are needed. Each tile then verifies its candidate pairs against
those texts and emits only the edges that merge clusters.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logvigil.llm.arrays import (
    to_text_buffer,
    mark_run_starts,
    expand_runs,
    counts_to_offsets,
    find_runs,
    slices_by_size,
)
from logvigil.llm.corpus import wrap_rows, select_id_and_text, text_or_empty
from logvigil.llm.memory import limit_arrow_batch_size, releasing
from logvigil.llm.probminhash import exact_similarities, sketch, weighted_shingles
from logvigil.operators.components import connected_components
from logvigil.operators.joins import lookup_join
from logvigil.sources.scratch import store

_TILE_KEYS = ("leader", "row", "column")
_TILE_SIDE_BYTES = 2**20
_PAIRS_PER_STEP = 2**15
# Skip pairs whose estimated similarity is over this many standard deviations below the threshold.
_MARGIN = 5


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    With the defaults, a pair at the threshold shares no band about 5 times in a million.
    ``tile_nodes`` only affects how the work is partitioned.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 40
    band_registers: int = 6
    tile_nodes: int = 512

    @property
    def registers(self) -> int:
        return self.bands * self.band_registers

    @property
    def least_agreement(self) -> float:
        expected = self.registers * self.threshold
        return expected - _MARGIN * math.sqrt(expected * (1 - self.threshold))


def near_duplicate_classes(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the smallest id in its connected component.

    Two texts share an edge if their probability Jaccard similarity meets the threshold. Words are
    split on whitespace and compared ignoring ASCII case. A text shorter than a shingle counts as
    one shingle. Null, empty and blank texts are duplicates of each other. Rows with a null id are
    excluded from clustering and get a null ``class_id``. An id with several texts gets the edges of
    each text that does not also appear under a smaller id.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = select_id_and_text(docs)
    sketch_col = sketch(F.col("text"), rule.shingle_words, rule.registers).alias(
        "sketch"
    )
    size = F.octet_length("text").alias("bytes")
    sketches = store(
        texts.select("doc_id", size, sketch_col).select("doc_id", "bytes", "sketch.*")
    )
    nodes = store(
        sketches.filter(F.col("doc_id").isNotNull())
        .groupBy("digest", "signature")
        .agg(F.min("doc_id"), F.max("bytes"), F.count("*"))
        .toDF("digest", "signature", "node", "bytes", "copies")
    )
    clusters = (
        nodes.join(_cluster_nodes(nodes, texts, rule), "node", "left")
        .filter(F.col("parent").isNotNull() | (F.col("copies") > 1))
        .select("digest", F.coalesce("parent", "node").alias("class_id"))
    )
    class_id = F.when(F.col("doc_id").isNotNull(), F.coalesce("class_id", "doc_id"))
    labeled = lookup_join(
        sketches.select("doc_id", "digest"), clusters, ["digest"], "left"
    )
    return labeled.select("doc_id", class_id.alias("class_id"))


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each cluster, breaking ties by the smallest text.

    Rows with a null id are always kept.
    """
    is_duplicate = F.bool_and(F.col("class_id") != F.col("doc_id")).alias(
        "is_duplicate"
    )
    duplicate_flags = store(
        near_duplicate_classes(docs, rule)
        .dropna()
        .groupBy("doc_id")
        .agg(is_duplicate, F.count("*").alias("rows"))
        .filter(F.col("is_duplicate") | (F.col("rows") > 1))
    )
    rows = wrap_rows(
        docs, F.col("doc_id").cast("long").alias("doc_id"), text_or_empty()
    )
    flagged = lookup_join(rows, duplicate_flags, ["doc_id"], "left")
    deduped = flagged.filter(F.col("is_duplicate").isNull()).select("row")
    if not duplicate_flags.filter(~F.col("is_duplicate")).isEmpty():
        repeated_ids = flagged.filter(~F.col("is_duplicate")).groupBy("doc_id")
        deduped = deduped.union(
            repeated_ids.agg(F.min_by("row", "text").alias("row")).select("row")
        )
    return deduped.select("row.*")


def _cluster_nodes(
    nodes: DataFrame, texts: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Map each non-root ``node`` to its ``parent``, the smallest node in its cluster."""
    members = store(_group_members(nodes, rule))
    node_texts = texts.withColumnRenamed("doc_id", "node")
    node_texts = store(
        lookup_join(node_texts, members.select("node").distinct(), ["node"]).distinct()
    )

    def find_edges(seated: DataFrame) -> DataFrame:
        candidates = _map_tiles(seated, _filter_candidate_members, rule, seated.schema)
        with_texts = candidates.join(node_texts.hint("merge"), "node")
        return _map_tiles(with_texts, _verify_edges, rule, "node long, parent long")

    parents = connected_components(
        find_edges(_assign_tiles(_mark_leader_probes(members), rule))
    )
    extra_edges = find_edges(
        _assign_tiles(_mark_minority_probes(members, parents), rule)
    )
    return connected_components(parents.union(extra_edges))


def _group_members(nodes: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Return one row per ``leader`` for each node that shares an LSH bucket with another node.

    Near duplicates collide in many bands, but mostly under the same few leaders.
    """
    width = rule.band_registers
    bucket_keys = (
        F.xxhash64(F.lit(band), F.substring("signature", band * width + 1, width))
        for band in range(rule.bands)
    )
    banded = nodes.select("node", F.explode(F.array(*bucket_keys)).alias("bucket"))
    buckets = banded.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("n")
    )
    collisions = lookup_join(
        banded, buckets.filter(F.col("n") > 1).drop("n"), ["bucket"]
    )
    members = collisions.select("leader", "node").distinct()
    return members.join(nodes.select("node", "signature", "bytes"), "node")


def _mark_leader_probes(members: DataFrame) -> DataFrame:
    size_aggs = [F.count("*").alias("size"), F.max("bytes").alias("longest")]
    groups = members.groupBy("leader").agg(*size_aggs)
    is_leader = F.col("node") == F.col("leader")
    probe_cols = {"class": F.col("node"), "probes": is_leader, "probers": F.lit(1)}
    return lookup_join(members, groups, ["leader"]).withColumns(probe_cols)


def _mark_minority_probes(members: DataFrame, parents: DataFrame) -> DataFrame:
    """Return members of multi-cluster groups, with ``probes`` set outside the largest cluster."""
    clustered = members.join(parents, "node", "left")
    clustered = clustered.withColumn("class", F.coalesce("parent", "node"))
    mixed_groups = (
        clustered.groupBy("leader", "class")
        .agg(F.count("*").alias("count"), F.max("bytes").alias("longest"))
        .groupBy("leader")
        .agg(
            F.sum("count").alias("size"),
            F.max("longest").alias("longest"),
            F.max(F.struct("count", "class"))["class"].alias("largest"),
            (F.sum("count") - F.max("count")).alias("probers"),
        )
        .filter(F.col("probers") > 0)
    )
    with_group_stats = lookup_join(clustered, mixed_groups, ["leader"], keys=members)
    return with_group_stats.withColumn("probes", F.col("class") != F.col("largest"))


def _assign_tiles(members: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Assign members to tiles so each probe is paired once with every other member of its group."""
    side = F.least(
        F.ceil(_TILE_SIDE_BYTES / (F.col("longest") + 1)), F.lit(rule.tile_nodes)
    )
    n_rows = F.ceil(F.col("size") / side)
    n_cols = F.ceil(F.col("probers") / side)
    node_row, node_col = (
        F.pmod(F.xxhash64("node"), count) for count in (n_rows, n_cols)
    )

    def to_tile(row: Column, column: Column, is_query: bool) -> Column:
        return F.struct(
            row.alias("row"), column.alias("column"), F.lit(is_query).alias("asks")
        )

    target_tiles = F.transform(
        F.sequence(F.lit(0), n_cols - 1), lambda i: to_tile(node_row, i, False)
    )
    query_tiles = F.transform(
        F.sequence(F.lit(0), n_rows - 1), lambda i: to_tile(i, node_col, True)
    )
    tiles = F.when(F.col("probes"), F.concat(target_tiles, query_tiles)).otherwise(
        target_tiles
    )
    return members.select(
        "leader", F.inline(tiles), "node", "class", "probes", "signature"
    )


def _map_tiles(
    seated: DataFrame, work: Callable, rule: SimilarityConfig, schema
) -> DataFrame:
    """Apply ``work`` to batches of complete tiles, each represented as a list of its members.

    The emitted edges depend on input order. Tiles and members are sorted so that a retried task
    emits the same edges as the earlier attempt, whose output other tasks may have partially read.
    """

    @releasing
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from work(batch["members"], rule)

    members = F.sort_array(F.collect_list(F.struct(*seated.columns))).alias("members")
    tiles = seated.groupBy(*_TILE_KEYS).agg(members).sortWithinPartitions(*_TILE_KEYS)
    return tiles.select("members").mapInArrow(process_batches, schema)


def _candidate_pairs(
    tiles: pa.ListArray, rule: SimilarityConfig
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield cross-cluster (query, target) indices with similar signatures, best first per query."""
    members = tiles.flatten()
    sizes = tiles.value_lengths().to_numpy()
    node, clusters, is_probe, is_query = (
        np.asarray(members.field(name)) for name in ("node", "class", "probes", "asks")
    )
    signatures = to_text_buffer(members.field("signature")).data.reshape(
        -1, rule.registers
    )
    queries = np.flatnonzero(is_query)
    tile_offsets = counts_to_offsets(sizes)
    tile_ids = expand_runs(sizes)[0]
    for chunk in slices_by_size(sizes[tile_ids[queries]], _PAIRS_PER_STEP):
        query_idx, position = expand_runs(sizes[tile_ids[queries[chunk]]])
        left = queries[chunk][query_idx]
        right = tile_offsets[tile_ids[left]] + position
        is_mirrored = is_probe[right] & (node[right] > node[left])
        is_eligible = (
            ~is_query[right] & ~is_mirrored & (clusters[left] != clusters[right])
        )
        left = left[is_eligible]
        right = right[is_eligible]
        agreement = (signatures[left] == signatures[right]).sum(axis=1)
        candidates = np.flatnonzero(agreement >= rule.least_agreement)
        best_first = candidates[np.lexsort((-agreement[candidates], left[candidates]))]
        yield left[best_first], right[best_first]


def _filter_candidate_members(
    tiles: pa.ListArray, rule: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    members = pa.RecordBatch.from_struct_array(tiles.flatten())
    is_candidate = np.zeros(len(members), bool)
    for left, right in _candidate_pairs(tiles, rule):
        is_candidate[left] = is_candidate[right] = True
    yield members.filter(is_candidate)


def _verify_edges(
    tiles: pa.ListArray, rule: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    tile_offsets = counts_to_offsets(tiles.value_lengths().to_numpy())
    sizes = np.diff(
        to_text_buffer(tiles.flatten().field("text")).offsets[tile_offsets]
        + 64 * tile_offsets
    )
    for chunk in slices_by_size(sizes, _TILE_SIDE_BYTES):
        edges = np.array(list(_merge_clusters(tiles[chunk], rule)), np.int64).reshape(
            -1, 2
        )
        yield pa.record_batch({"node": edges.max(axis=1), "parent": edges.min(axis=1)})


def _merge_clusters(
    tiles: pa.ListArray, rule: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield pairs of clusters joined by a verified edge, skipping members already merged."""
    members = tiles.flatten()
    clusters = np.array(members.field("class"))
    shingles = weighted_shingles(members.field("text"), rule.shingle_words)
    for left, right in _candidate_pairs(tiles, rule):
        for start, count in zip(*find_runs(mark_run_starts(left))):
            query = left[start]
            pending = right[start : start + count]
            batch_size = 4
            while len(pending := pending[clusters[pending] != clusters[query]]):
                batch = pending[:batch_size]
                pending = pending[batch_size:]
                batch_size = 8 * batch_size
                matches = batch[
                    exact_similarities(shingles, query, batch) >= rule.threshold
                ]
                root, *others = np.unique(clusters[[query, *matches]])
                yield from ((root, other) for other in others)
                clusters[np.isin(clusters, others)] = root
