import zlib
from collections import Counter

import numpy as np
import pytest

from logvigil.llm.packing import assemble_sequences, cut_pieces, pack_pieces
from logvigil.llm.packing_plan import (
    best_fit_decreasing,
    plan_sequences,
    solve_configuration_program,
)
from logvigil.llm.queries import packed_sequences
from tests.llm.corpora import (
    documents,
    random_text,
    sorted_tuples,
    with_conflicting_columns,
)
from tests.llm.test_tokens import reference_token_ids


def expected_pieces(rows, capacity):
    for (doc_id, _), ids in zip(rows, reference_token_ids(text for _, text in rows)):
        ids = np.array([*ids, 2], "<u4")
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            yield doc_id, piece_index, start, end - start, ids[start:end].tobytes()


def assert_gapless(layout, capacity):
    layout = layout.sort_values(["sequence_id", "offset"])
    end_offsets = layout.groupby("sequence_id").length.cumsum()
    assert (layout.offset == end_offsets - layout.length).all() and (
        end_offsets <= capacity
    ).all()
    assert list(layout.sequence_id.unique()) == list(
        range(layout.sequence_id.nunique())
    )


@pytest.mark.parametrize("seed", range(12))
def test_plan_assigns_each_piece_exactly_once(seed):
    rng = np.random.default_rng(seed)
    capacity = int(rng.integers(1, 70))
    demand = rng.integers(0, 10**seed + 2, capacity + 1) * (
        rng.random(capacity + 1) < 0.5
    )
    demand[0] = 0
    assigned_counts = np.zeros_like(demand)
    for configuration, count in plan_sequences(demand).items():
        assert 0 < sum(configuration) <= capacity and count > 0
        np.add.at(assigned_counts, list(configuration), count)
    assert (assigned_counts == demand).all()


def test_configuration_program_outperforms_greedy_packing():
    demand = np.zeros(101, np.int64)
    demand[[51, 27, 26, 23]] = 6_000, 6_000, 6_000, 12_000
    assert best_fit_decreasing(Counter(), demand.tolist()).total() == 11_000
    assert sum(solve_configuration_program(demand).values()) == pytest.approx(
        9_000, rel=0.02
    )
    assert plan_sequences(demand).total() <= 9_000 * 1.02


def test_documents_round_trip_through_packed_sequences(spark):
    rows = [(n, random_text(n, n % 13)) for n in range(60)] + [
        (70, " a" * 31),
        (71, " a" * 32),
    ]
    rows += [
        (None, "no id"),
        (80, None),
        (81, "twice"),
        (81, "twice"),
        (82, random_text(0, 5_000)),
    ]
    packed_df = pack_pieces(
        cut_pieces(with_conflicting_columns(documents(spark, rows)), 32), 32
    )
    layout = packed_df.collect()
    assert sorted_tuples(row[:5] for row in layout) == sorted_tuples(
        expected_pieces(rows, 32)
    )
    assert_gapless(packed_df.toPandas(), 32)
    sequences = {
        row.sequence_id: row.token_ids
        for row in assemble_sequences(packed_df).collect()
    }
    for row in layout:
        assert (
            sequences[row.sequence_id][4 * row.offset :][: 4 * row.length]
            == row.token_ids
        )


def test_layout_is_independent_of_partitioning(spark):
    pieces = spark.range(3_000).selectExpr(
        "id doc_id", "0 piece", "if(id % 3 = 0, 7, id % 40 + 1)"
    )
    pieces = pieces.toDF("doc_id", "piece", "length").selectExpr(
        "*", "'x' offset", "1 number"
    )
    single_partition_df, multi_partition_df = (
        pack_pieces(pieces.repartition(n), 40) for n in (1, 7)
    )
    assert sorted_tuples(single_partition_df.collect()) == sorted_tuples(
        multi_partition_df.collect()
    )
    assert_gapless(single_partition_df.toPandas(), 40)


def test_handles_empty_input_and_rejects_oversized_pieces(spark):
    assert pack_pieces(cut_pieces(documents(spark, []))).count() == 0
    with pytest.raises(ValueError, match="no length from 1 to 4"):
        pack_pieces(spark.sql("SELECT 1 doc_id, 0 piece, 5 length"), 4)


def test_sample_corpus_packing_is_near_optimal(spark, tiny_data):
    rows = (
        spark.read.parquet(f"{tiny_data}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    layout = packed_sequences(spark, tiny_data).toPandas()
    assert sorted_tuples(layout.iloc[:, :5].itertuples(index=False)) == sorted_tuples(
        (*piece, zlib.crc32(ids)) for *piece, ids in expected_pieces(rows, 1024)
    )
    assert_gapless(layout, 1024)
    assert layout.sequence_id.nunique() <= layout.length.sum() // 1024 + 2
