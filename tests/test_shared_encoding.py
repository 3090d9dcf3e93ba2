"""Tests for scoring the same requests with multiple saved detectors in a single pass."""

from pyspark.sql import functions as F

from logvigil.anomalies import BINARY_CLASSES
from logvigil.models.algorithms import random_forest
from logvigil.models.detector import Detector, add_verdicts
from logvigil.models.training import TrainingSet
from logvigil.operators.features import binary_examples
from logvigil.sources.labelled import read_labelled
from tests.helpers import labelled, collect_sorted_tuples, write_table


def test_only_detectors_from_same_training_set_share_encoding(
    spark, tmp_path, monkeypatch
):
    rows = [labelled(n, ip=f"ip{n % 4}", anomalous=n % 2) for n in range(40)]
    source = write_table(tmp_path, "labelled_requests", rows)
    examples_df = binary_examples(read_labelled(spark, source))
    shared_set = TrainingSet.prepare(examples_df, BINARY_CLASSES)
    filtered_set = TrainingSet.prepare(
        examples_df.filter("ip != 'ip0'"), BINARY_CLASSES
    )
    output_specs = {}
    for seed, training_set in enumerate([shared_set, shared_set, filtered_set]):
        path = str(tmp_path / f"detector_{seed}")
        training_set.fit(random_forest(5, 2), seed).save(spark, path)
        output_specs[f"verdict_{seed}"] = Detector.load(spark, path), F.col(
            "probabilities"
        )

    encode_calls = []
    original_encode = Detector.encode

    def spy_encode(detector, requests):
        encode_calls.append(detector)
        return original_encode(detector, requests)

    monkeypatch.setattr(Detector, "encode", spy_encode)
    scored_df = add_verdicts(examples_df, output_specs)
    assert len(encode_calls) == 2 and scored_df.columns == [
        *examples_df.columns,
        *output_specs,
    ]
    for name, (detector, output_col) in output_specs.items():
        expected_df = detector.score(examples_df).select("row_id", output_col)
        assert collect_sorted_tuples(
            scored_df.select("row_id", name)
        ) == collect_sorted_tuples(expected_df)
