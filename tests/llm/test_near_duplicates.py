import math
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from logvigil.llm import near_duplicates
from logvigil.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from logvigil.llm.probminhash import (
    compute_signatures,
    exact_similarities,
    weighted_shingles,
)
from logvigil.llm.queries import duplicate_classes
from logvigil.operators.joins import BROADCAST_LIMIT_SETTING
from tests.llm.corpora import (
    documents,
    mutate_text,
    random_text,
    sorted_tuples,
    with_conflicting_columns,
)


def weights(text):
    words = text.encode().lower().split()
    counts = Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def probability_jaccard(left, right):
    if left.keys().isdisjoint(right) or {*left.values(), *right.values()} == {1}:
        return len(left.keys() & right.keys()) / len(left | right)
    x, y = np.array([(left.get(key, 0), right.get(key, 0)) for key in left | right]).T
    shared = Counter((a, b) for a, b in zip(x, y) if a and b)
    return sum(
        count / np.maximum(x / a, y / b).sum() for (a, b), count in shared.items()
    )


def brute_force_clusters(rows):
    shingles = {doc_id: weights(text) for doc_id, text in rows}
    clusters = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if (
            clusters[a] != clusters[b]
            and probability_jaccard(shingles[a], shingles[b]) > 0.8 - 1e-9
        ):
            target_id, source_id = sorted((clusters[a], clusters[b]))
            clusters = {
                doc_id: target_id if c == source_id else c
                for doc_id, c in clusters.items()
            }
    return clusters


def test_signatures_approximate_exact_similarity():
    line = random_text(1, 12)
    body = random_text(2, 60)
    pairs = [
        (body, mutate_text(body, 1, 2)),
        (f"{line} " * 40 + body, f"{line} {body}"),
        (f"{line} " * 9 + random_text(3, 10), f"{line} " * 30 + random_text(4, 20)),
        ("Two words", "two\nWORDS"),
        (body, line),
    ]
    expected = [probability_jaccard(weights(a), weights(b)) for a, b in pairs]
    exact = [
        exact_similarities(weighted_shingles(pa.array(p), 5), 0, np.arange(2))
        for p in pairs
    ]
    assert np.array(exact) == pytest.approx(
        np.array([(1, value) for value in expected])
    )
    left, right = (
        compute_signatures(weighted_shingles(pa.array(t), 5), 8_192)
        for t in zip(*pairs)
    )
    assert (left == right).mean(axis=1) == pytest.approx(expected, abs=0.025)


def test_signatures_are_independent_of_batching():
    texts = [random_text(n, 3**n) for n in range(9)] + [""]
    unbatched = [
        compute_signatures(weighted_shingles(pa.array([text]), 5), 240)[0]
        for text in texts
    ]
    assert (
        compute_signatures(weighted_shingles(pa.array(texts), 5), 240) == unbatched
    ).all()


def test_finds_matches_when_bucket_representatives_are_dissimilar(spark, setting):
    setting(BROADCAST_LIMIT_SETTING, "0")
    passage = random_text(0, 150)
    texts = [f"{passage} {random_text(n, 24)}" for n in range(1, 80)]
    texts += [f"{passage} {random_text(n, 16)}" for n in range(100, 120)]
    chain = [random_text(200, 150)]
    for step in range(10):
        chain.append(mutate_text(chain[-1], step, 2))
    threshold_text = random_text(300, 54)
    rows = list(
        enumerate(
            [
                *texts,
                *chain[::2],
                *chain[1::2],
                threshold_text,
                " ".join(threshold_text.split()[:44]),
            ]
        )
    )
    expected = brute_force_clusters(rows)
    assert sorted(Counter(expected.values()).values())[-4:] == [1, 2, 11, 20]
    clusters_df = near_duplicate_classes(
        documents(spark, rows), SimilarityConfig(tile_nodes=32)
    )
    assert dict(clusters_df.collect()) == expected


@pytest.mark.parametrize("edits, least_classes", [(1, 1), (4, 100)])
def test_large_buckets_are_not_expanded_into_pairs(
    spark, monkeypatch, edits, least_classes
):
    row_counts = []
    map_tiles = near_duplicates._map_tiles

    def map_tiles_spy(tiled_df, *args):
        row_counts.append(tiled_df.count())
        return map_tiles(tiled_df, *args)

    monkeypatch.setattr(near_duplicates, "_map_tiles", map_tiles_spy)
    rows = [(n, mutate_text(random_text(0, 200), n, edits)) for n in range(400)]
    actual = dict(near_duplicate_classes(documents(spark, rows)).collect())
    assert (
        actual == brute_force_clusters(rows)
        and len(set(actual.values())) >= least_classes
    )
    assert max(row_counts) < 40 * len(rows)


def test_handles_edge_case_rows(spark):
    long_text = random_text(1, 200_000)
    rows = [
        (9, None),
        (8, ""),
        (10, " \n"),
        (None, "a"),
        (None, "a"),
        (-3, "a"),
        (4, "A"),
    ]
    rows += [
        (5, "twice"),
        (5, "twice"),
        (6, long_text),
        (7, mutate_text(long_text, 1, 50)),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    cluster_ids = [8, 8, 8, None, None, -3, -3, 5, 5, 6, 6]
    assert sorted_tuples(near_duplicate_classes(docs).collect()) == sorted_tuples(
        (doc_id, cluster_id)
        for (doc_id, _), cluster_id in zip(rows, cluster_ids, strict=True)
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [8, None, None, -3, 5, 6]
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_sample_corpus_matches_brute_force(spark, tiny_data):
    rows = (
        spark.read.parquet(f"{tiny_data}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert sorted_tuples(
        duplicate_classes(spark, tiny_data).collect()
    ) == sorted_tuples(
        (doc_id, cluster_id, doc_id != cluster_id)
        for doc_id, cluster_id in brute_force_clusters(rows).items()
    )
