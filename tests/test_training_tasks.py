"""Tests for scaling training to more examples by increasing task count rather than task size."""

import pytest

from logvigil.anomalies import BINARY_CLASSES
from logvigil.models import training
from logvigil.models.algorithms import RANDOM_FOREST
from logvigil.operators.features import binary_examples
from logvigil.sources.labelled import read_labelled
from tests.helpers import at, labelled, message, payload, write_table

ROWS_PER_TASK = 100


class FitIntercepted(Exception):
    """Raised to abort a job at its first fit call and capture the training data."""


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    folder = tmp_path_factory.mktemp("examples")
    write_table(folder, "topic_messages", [message(0, payload())])
    write_table(folder, "class_names", [(0, "not anomalous"), (1, "ddos")])
    write_table(folder, "saved_vocabulary", [("method", "GET", 0)])
    root_nodes = [
        (name, 0, 1, None, None, None, [1, 1]) for name in ("binary", "multiclass")
    ]
    write_table(folder, "saved_forest_nodes", root_nodes)
    return write_table(
        folder, "labelled_requests", [labelled(n, time=at(n)) for n in range(2_000)]
    )


def test_caching_node_ids_produces_identical_trees(spark, tiny_data):
    examples_df = binary_examples(read_labelled(spark, tiny_data))
    train_df = training.TrainingSet.prepare(examples_df, BINARY_CLASSES).rows
    forest = RANDOM_FOREST.stages(8, 2, 1)[0].setLabelCol("label")
    uncached_model, cached_model = (
        forest.fit(train_df, {forest.cacheNodeIds: cache}) for cache in (False, True)
    )
    assert (
        uncached_model.totalNumNodes > 100
        and uncached_model.toDebugString == cached_model.toDebugString
    )
