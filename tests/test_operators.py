"""Compare the generic operators with brute-force reference implementations on skewed data."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate, groupby, pairwise

import pytest
from pandas.testing import assert_frame_equal
from pyspark.sql import functions as F

from logvigil.operators.clipping import clip_sizes
from logvigil.operators.components import connected_components
from logvigil.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    lookup_join,
    many_to_many_join,
)
from logvigil.operators.ordering import (
    exact_quantile,
    add_row_numbers,
    add_running_totals,
)
from logvigil.operators.rates import add_long_rolling_sums, add_rolling_sums
from logvigil.operators.spans import merge_spans, sessionize
from logvigil.operators.vocabulary import top_terms, count_terms, index_terms
from logvigil.session import shuffle_partitions
from logvigil.sources.tables import collect_bounded, constant_table
from tests.helpers import physical_plan, collect_sorted_tuples, collect_tuples


@pytest.fixture
def dice():
    return random.Random(3)


def skewed_key(rng):
    return "hot" if rng.random() < 0.6 else rng.choice("abxyz")


def test_add_row_numbers_returns_rows_in_sort_order(spark, dice):
    values = dice.sample(range(-5_000, 5_000), 3_000)
    df = constant_table(spark, [(value,) for value in values], "value bigint")
    numbered_df = add_row_numbers(df, ["value"], "place", start=1)
    assert numbered_df.rdd.getNumPartitions() > 1
    assert collect_tuples(numbered_df) == list(enumerate(sorted(values), 1))


def test_row_numbers_restart_per_group(spark, dice):
    rows = sorted((skewed_key(dice), n) for n in range(2_000))
    df = constant_table(spark, dice.sample(rows, len(rows)), "key string, n int")
    expected = [
        (row_number, *row)
        for _, group in groupby(rows, key=lambda row: row[0])
        for row_number, row in enumerate(group)
    ]
    assert (
        collect_tuples(add_row_numbers(df, ["n"], "place", within=["key"])) == expected
    )


def test_running_total_over_single_group_has_balanced_partitions(spark):
    totals_df = add_running_totals(
        spark.range(8_000), [], ["id"], sums={"sum": F.col("id")}
    )
    partition_sizes = Counter(
        partition_id
        for partition_id, _ in collect_tuples(
            totals_df.select(F.spark_partition_id(), "sum")
        )
    )
    assert len(partition_sizes) == shuffle_partitions(spark)
    assert max(partition_sizes.values()) < 1.5 * min(partition_sizes.values())


def test_running_totals_accumulate_across_range_partitions(spark, dice):
    rows = sorted(
        (skewed_key(dice), n, dice.randint(-50, 5_000 - n)) for n in range(2_000)
    )
    df = constant_table(
        spark, dice.sample(rows, len(rows)), "key string, n int, value bigint"
    )
    value_col = F.col("value")
    result_df = add_running_totals(
        df, ["key"], ["n"], sums={"sum": value_col}, maxima={"max": value_col}
    )

    expected = []
    for key in sorted({row[0] for row in rows}):
        group = [row for row in rows if row[0] == key]
        values = [row[2] for row in group]
        totals = zip(group, accumulate(values), accumulate(values, max), strict=True)
        expected += [
            (*row, running_sum, running_max) for row, running_sum, running_max in totals
        ]
    assert collect_sorted_tuples(result_df) == expected


@pytest.mark.parametrize("share", [Fraction(1, 1_000), Fraction(4, 5), Fraction(1)])
def test_exact_quantile(spark, dice, share):
    values = sorted(
        [-(10**15), 10**17, *(dice.randint(0, 10**6) for _ in range(698)), *[7] * 300]
    )
    df = constant_table(spark, [(value,) for value in [*values, None]], "n bigint")
    assert (
        exact_quantile(df, F.col("n"), share)
        == values[math.ceil(share * len(values)) - 1]
    )


def test_top_terms_match_prefix_of_full_ranking(spark, dice):
    rows = [(str(int(dice.paretovariate(0.3))), skewed_key(dice)) for _ in range(3_000)]
    counts_df = count_terms(
        constant_table(spark, rows, "many string, few string"), ["many", "few"]
    )
    expected_df = index_terms(counts_df).where("term_index < 200")
    assert collect_sorted_tuples(top_terms(counts_df, 200)) == collect_sorted_tuples(
        expected_df
    )


@pytest.mark.parametrize(
    "limit, strategy", [("100000", "BroadcastHash"), ("99", "SortMerge")]
)
def test_lookup_join_broadcasts_only_within_limit(spark, setting, limit, strategy):
    setting(BROADCAST_LIMIT_SETTING, limit)
    lookup_df = spark.range(10).withColumn("name", F.concat(F.lit("n"), "id"))
    joined_df = lookup_join(spark.range(8, 11), lookup_df, ["id"], "left")
    assert strategy in physical_plan(joined_df)
    assert collect_sorted_tuples(joined_df) == [(8, "n8"), (9, "n9"), (10, None)]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_shuffle_lookup_join_splits_hot_and_null_keys_across_partitions(
    spark, setting, how
):
    setting(BROADCAST_LIMIT_SETTING, "0")
    join_key = F.expr(
        "CASE id % 5 WHEN 0 THEN id % 1000 WHEN 1 THEN NULL WHEN 2 THEN -1 ELSE 7 END"
    )
    df = spark.range(100_000, numPartitions=16).withColumn("key", join_key)
    lookup_df = spark.range(500).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("double")
    )
    joined_df = lookup_join(df, lookup_df, ["key"], how)
    expected_df = df.join(lookup_df, "key", how)
    result = (
        joined_df.withColumn("task", F.spark_partition_id())
        .toPandas()
        .sort_values("id")
    )
    assert_frame_equal(
        result.drop(columns="task").reset_index(drop=True),
        expected_df.orderBy("id").toPandas(),
    )
    for _, key_group in result.groupby("key", dropna=False):
        assert len(key_group) < 20_000 or key_group.task.nunique() > 1


def test_lookup_join_matches_hot_int_key_to_bigint_key(spark, setting):
    setting(BROADCAST_LIMIT_SETTING, "0")
    df = spark.range(50_000, numPartitions=8).select(
        (F.col("id") % 2).cast("int").alias("key")
    )
    lookup_df = constant_table(spark, [(1,), (2**32,)], "key bigint")
    assert lookup_join(df, lookup_df, ["key"]).count() == 25_000


def test_many_to_many_join_shards_hot_key_without_losing_matches(spark, dice):
    left = [(skewed_key(dice), n) for n in range(500)]
    right = [(skewed_key(dice), n) for n in range(40)]
    joined_df = many_to_many_join(
        constant_table(spark, left, "key string, a int"),
        constant_table(spark, right, "key string, b int"),
        ["key"],
        spread_by="a",
        shard_rows=20,
    ).select("key", "a", "b", F.spark_partition_id())
    rows = collect_tuples(joined_df)
    assert sorted(row[:3] for row in rows) == sorted(
        (left_key, a, b)
        for left_key, a in left
        for right_key, b in right
        if left_key == right_key
    )
    assert len({partition_id for key, _, _, partition_id in rows if key == "hot"}) > 1


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most 5 things"):
        collect_bounded(spark.range(6), 5, "things")


def test_rolling_sums_cross_block_boundaries(spark, dice):
    tick_counts = Counter(
        (skewed_key(dice), dice.randint(-900, 900)) for _ in range(600)
    )
    rows = [(*key_tick, count) for key_tick, count in tick_counts.items()]
    df = constant_table(spark, rows, "key string, tick bigint, n bigint")
    windows = {"near": ("n", 3), "far": ("n", 10)}

    def compute_expected_row(key, tick):
        counts = {t: n for (other_key, t), n in tick_counts.items() if other_key == key}
        sums = (
            sum(n for t, n in counts.items() if tick - window_size < t <= tick)
            for window_size in (3, 10)
        )
        return (
            key,
            tick,
            counts[tick],
            *sums,
            max((t for t in counts if t < tick), default=None),
        )

    expected = [compute_expected_row(*key_tick) for key_tick in sorted(tick_counts)]
    assert (
        collect_sorted_tuples(add_long_rolling_sums(df, ["key"], windows)) == expected
    )
    assert collect_sorted_tuples(add_rolling_sums(df, ["key"], windows)) == [
        row[:-1] for row in expected
    ]


def reference_merge_spans(spans, max_gap):
    merged = []
    for key, start, end in sorted(spans):
        if merged and merged[-1][0] == key and start <= merged[-1][2] + max_gap:
            _, prev_start, prev_end, count = merged.pop()
            merged.append((key, prev_start, max(prev_end, end), count + 1))
        else:
            merged.append((key, start, end, 1))
    return merged


def test_sessions_span_multiple_blocks(spark, dice):
    events = [("steady", tick) for tick in range(-3_000, 6_000, 2)]
    events += [(skewed_key(dice), dice.randint(-9_000, 9_000)) for _ in range(15_000)]
    df = constant_table(spark, events, "key string, tick bigint").withColumn(
        "n", F.lit(1)
    )
    result_df = sessionize(df, ["key"], 2, [F.sum("n").alias("n")])
    assert collect_sorted_tuples(result_df) == reference_merge_spans(
        [(key, tick, tick) for key, tick in events], 2
    )


def test_merge_spans_handles_nested_spans(spark, dice):
    starts = [dice.randint(0, 20_000) for _ in range(400)]
    spans = [
        (skewed_key(dice), start, start + dice.choice([0, 0, 5, 300]))
        for start in starts
    ]
    df = constant_table(spark, spans, "key string, start bigint, end bigint")
    result_df = merge_spans(
        df.withColumn("n", F.lit(1)), ["key"], 10, [F.sum("n").alias("n")]
    )
    assert collect_sorted_tuples(result_df) == reference_merge_spans(spans, 10)


def test_connected_components_on_path_and_star_graphs(spark, dice):
    shuffled_path = dice.sample(range(150), 150)
    ordered_path = range(200, 300)
    star = range(300, 600)
    edges = [
        *pairwise(shuffled_path),
        *pairwise(ordered_path),
        *((450, n) for n in star if n != 450),
    ]
    edges_df = constant_table(spark, map(sorted, edges), "parent int, node int")
    expected = [
        (n, min(component))
        for component in (shuffled_path, ordered_path, star)
        for n in sorted(component)[1:]
    ]
    assert (
        collect_sorted_tuples(connected_components(edges_df).select("node", "parent"))
        == expected
    )


def reference_sigma_clip(sizes):
    remaining, iterations = sizes, 0
    while True:
        mean = Fraction(sum(remaining), len(remaining))
        variance = sum((size - mean) ** 2 for size in remaining) / len(remaining)
        inliers = [
            size
            for size in remaining
            if size <= mean or (size - mean) ** 2 <= 9 * variance
        ]
        if len(inliers) == len(remaining):
            return (
                len(sizes),
                len(sizes) - len(remaining),
                iterations,
                float(mean),
                max(remaining),
            )
        remaining, iterations = inliers, iterations + 1


@pytest.mark.parametrize("largest", [12, 1_000])
def test_sigma_clipping_is_exact_for_single_and_multiple_passes(spark, dice, largest):
    sizes_by_path = {
        "at the limit": [2**62] * 27 + [2**63 - 1] * 3,
        "equal": [5] * 30,
        "heavy tail": [int(100 * dice.paretovariate(0.8)) for _ in range(200)],
        "just over": [2**62] * 28 + [2**62 + 1] * 3,
        "wide first round": [100] * 900 + [10**6 + n for n in range(20)] + [500],
    }
    rows = [(path, size) for path, sizes in sizes_by_path.items() for size in sizes] + [
        ("rare", 1)
    ] * 29
    result_df = clip_sizes(
        constant_table(spark, rows, "path string, size bigint"), 30, largest
    )
    assert collect_sorted_tuples(result_df) == [
        (path, *reference_sigma_clip(sizes)) for path, sizes in sizes_by_path.items()
    ]
