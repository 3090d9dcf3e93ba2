import math

import numpy as np
import pytest
from pyspark.ml.feature import StringIndexer

from logvigil.operators.features import (
    FEATURE_COLUMNS,
    INDEX_COLUMNS,
    assemble_features,
)
from logvigil.operators.joins import BROADCAST_LIMIT_SETTING
from logvigil.plans.feature_tables import (
    assemble_inference_features,
    assemble_training_features,
    capped_vocabulary_coverage,
    fit_vocabularies,
    split_train_test,
)
from logvigil.sources.labelled import read_labelled
from tests.helpers import (
    assert_matches_definition,
    collect_sorted_tuples,
    table_rows,
    collect_tuples,
    write_table,
)


@pytest.mark.parametrize(
    "assemble", [assemble_training_features, assemble_inference_features]
)
def test_feature_vector_preserves_column_order(spark, awkward_data, assemble):
    features_df = (
        assemble(spark, awkward_data).orderBy("row_id").select(*FEATURE_COLUMNS)
    )
    vectors = assemble(spark, awkward_data, as_vector=True).orderBy("row_id").collect()
    np.testing.assert_array_equal(
        [row.features.toArray() for row in vectors], collect_tuples(features_df)
    )


def test_indices_match_mllib_string_indexer(spark, tiny_data):
    labelled_df = read_labelled(spark, tiny_data)
    index_cols = list(INDEX_COLUMNS.values())
    indexer = StringIndexer(
        inputCols=list(INDEX_COLUMNS), outputCols=index_cols, handleInvalid="keep"
    )
    expected_df = (
        indexer.fit(labelled_df).transform(labelled_df).select("row_id", *index_cols)
    )
    actual_df = assemble_training_features(spark, tiny_data).select(
        "row_id", *index_cols
    )
    assert set() < set(collect_tuples(actual_df)) <= set(collect_tuples(expected_df))


def test_saved_indices_apply_to_unlabelled_rows(spark, awkward_data, output):
    training_df = assemble_training_features(spark, awkward_data, output=output)
    unlabelled_df = read_labelled(spark, awkward_data).drop("anomalous", "category")
    inference_df = assemble_features(
        unlabelled_df, spark.read.parquet(f"{output}/vocabulary.parquet")
    )
    assert "binary_label" not in inference_df.columns
    columns = ["row_id", *FEATURE_COLUMNS]
    assert collect_sorted_tuples(
        inference_df.select(columns).dropna()
    ) == collect_sorted_tuples(training_df.select(columns))


def test_features_are_unchanged_when_vocabulary_exceeds_broadcast_limit(
    spark, awkward_data, setting
):
    setting(BROADCAST_LIMIT_SETTING, "0")
    features_df = assemble_training_features(spark, awkward_data)
    assert_matches_definition(features_df, "assemble_training_features", awkward_data)


def test_capped_vocabulary_is_saved_in_inference_format(spark, data, output):
    capped_vocabulary_coverage(spark, data, output=output)
    fit_vocabularies(spark, data, output=output)
    columns = ["field", "term", "term_index"]
    capped_vocab_df = spark.read.parquet(f"{output}/saved_vocabulary.parquet").select(
        columns
    )
    full_vocab_df = spark.read.parquet(f"{output}/vocabulary.parquet").select(columns)
    assert collect_sorted_tuples(capped_vocab_df) == collect_sorted_tuples(
        full_vocab_df.where("term_index < 1023")
    )
    features = assemble_inference_features(spark, data, detectors=output).toPandas()
    assert features.path_idx.max() == 1023


def test_split_is_approximately_80_20_per_category(spark, data):
    split = split_train_test(spark, data).toPandas()
    assert sorted(split.row_id) == sorted(
        row[0] for row in table_rows(data, "labelled_requests")
    )
    for rows in [
        split,
        *(group for _, group in split.groupby("category", dropna=False)),
    ]:
        assert (
            abs((rows.split == "test").sum() - len(rows) / 5)
            <= 2.4 * math.sqrt(len(rows)) + 1
        )


def test_split_depends_on_seed_and_weights_but_not_file_layout(
    spark, tiny_data, tmp_path
):
    def get_test_ids(source, **options):
        split = split_train_test(spark, source, **options)
        return {row.row_id for row in split.where("split = 'test'").collect()}

    rows = table_rows(tiny_data, "labelled_requests")[::-1]
    write_table(tmp_path, "labelled_requests", rows[::2])
    reordered_dir = write_table(tmp_path, "labelled_requests", rows[1::2])
    assert (
        get_test_ids(tiny_data)
        == get_test_ids(reordered_dir)
        != get_test_ids(tiny_data, seed=1)
    )
    assert len(get_test_ids(tiny_data, train_weight=1, test_weight=1)) == pytest.approx(
        500, abs=60
    )
    with pytest.raises(ValueError, match="weights"):
        split_train_test(spark, tiny_data, test_weight=-1)
