"""Random forests that differ only in maximum depth share their upper tree levels."""

import random

import pytest

from logvigil.anomalies import BINARY_CLASSES
from logvigil.models.algorithms import random_forest
from logvigil.models.training import TrainingSet
from logvigil.operators.features import binary_examples
from logvigil.sources.labelled import read_labelled
from tests.helpers import at, labelled, collect_tuples, write_table


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    # Synthetic requests. Label noise produces deep trees with leaves that need merging.
    rng, rows = random.Random(1), []
    for n in range(900):
        client = rng.randrange(12)
        size = rng.randrange(50)
        label = int(rng.random() < (0.8 if client % 3 == 0 and size > 20 else 0.15))
        rows.append(
            labelled(n, ip=f"ip{client}", size=size, time=at(n % 40), anomalous=label)
        )
    return write_table(tmp_path_factory.mktemp("noisy"), "labelled_requests", rows)


def tree_splits(detector):
    return detector.model.stages[-2].toDebugString.splitlines()[1:]


@pytest.mark.parametrize("trees", [20, 40])
def test_truncated_forest_matches_independently_trained_forest(spark, source, trees):
    training_set = TrainingSet.prepare(
        binary_examples(read_labelled(spark, source)), BINARY_CLASSES
    )
    detectors_by_depth = training_set.fit_forests(trees, [5, 8])
    assert len(tree_splits(detectors_by_depth[5])) < len(
        tree_splits(detectors_by_depth[8])
    )
    for depth, detector in detectors_by_depth.items():
        reference = training_set.fit(random_forest(trees, depth))
        assert detector.model.stages[-2].getMaxDepth() == depth
        assert tree_splits(detector) == tree_splits(reference)
        assert collect_tuples(detector.classify(training_set.rows)) == collect_tuples(
            reference.classify(training_set.rows)
        )
