import math
import random

import pytest

from logvigil.llm.queries import nearest_vectors
from logvigil.llm.search import quantise, top_k
from tests.llm.corpora import (
    assert_matches_sql,
    sorted_tuples,
    with_conflicting_columns,
)


def make_quantised_vectors(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(2)
    return quantise(with_conflicting_columns(df))


def brute_force_top_k(rows, k):
    valid_vectors = [
        (vec_id, tuple(math.floor(64 * x) for x in vector))
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    for query_id, query in {row for row in valid_vectors if row[0] % 2 == 0}:
        scores = [
            (sum(map(math.prod, zip(query, v))), i)
            for i, v in valid_vectors
            if i != query_id
        ]
        clipped = [
            (-min(max(score, -(2**63)), 2**63 - 1), vec_id) for score, vec_id in scores
        ]
        for rank, (score, vec_id) in enumerate(sorted(clipped)[:k], 1):
            yield query_id, rank, vec_id, -score


@pytest.mark.parametrize("density, blocks", [(1, (7, 13)), (0.05, (2_048, 4_096))])
def test_ranks_match_brute_force_with_ties(spark, density, blocks):
    rng = random.Random(1)
    rows = [
        (n, [rng.randint(-2, 2) / 64 * (rng.random() < density) for _ in range(30)])
        for n in range(-20, 280)
    ]
    vectors_df = make_quantised_vectors(spark, rows)
    result_df = top_k(vectors_df.filter("vec_id % 2 = 0"), vectors_df, 20, *blocks)
    assert sorted_tuples(result_df.collect()) == sorted_tuples(
        brute_force_top_k(rows, 20)
    )


@pytest.mark.parametrize("k, blocks", [(3, (1, 2)), (50, (100, 100))])
def test_handles_edge_case_vectors(spark, k, blocks):
    rows = [
        (0, [1.0, -0.3]),
        (1, None),
        (2, [None, 1.0]),
        (3, [math.nan]),
        (4, [-math.inf]),
    ]
    rows += [
        (5, []),
        (6, [0.0]),
        (None, [9.0]),
        (7, [2.0, 1.0, 5.0]),
        (7, [2.0, 1.0, 5.0]),
    ]
    rows += [
        (8, [1e3]),
        (8, [1e3]),
        (8, [-1.0]),
        (10, [1e6, 1e6]),
        (12, [1e12]),
        (14, [-1e12]),
    ]
    vectors_df = make_quantised_vectors(spark, rows)
    result_df = top_k(vectors_df.filter("vec_id % 2 = 0"), vectors_df, k, *blocks)
    assert sorted_tuples(result_df.collect()) == sorted_tuples(
        brute_force_top_k(rows, k)
    )


def test_empty_inputs_and_self_matches_return_no_rows(spark):
    empty_df = make_quantised_vectors(spark, [])
    single_row_df = make_quantised_vectors(spark, [(1, [1.0])])
    for inputs in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert top_k(*inputs, 3).count() == 0


def test_sample_corpus_matches_reference_sql(spark, data):
    assert_matches_sql(nearest_vectors(spark, data), "nearest_vectors", data)
