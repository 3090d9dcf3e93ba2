"""Deploy trained detectors and shadow-test candidates before rollout."""

from collections.abc import Iterator, Mapping
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession

from logvigil.models.algorithms import RANDOM_FOREST
from logvigil.models.deployed import load_detectors
from logvigil.models.detector import Detector
from logvigil.models.saved_forest import BINARY, MAX_NODES, MULTICLASS
from logvigil.models.training import TrainingSet
from logvigil.operators.features import class_examples
from logvigil.operators.messages import to_requests
from logvigil.operators.metrics import count_prediction_changes
from logvigil.schemas import FEATURES, TABLE_SCHEMAS, TEXT_FIELDS
from logvigil.session import run_concurrently
from logvigil.sources import files
from logvigil.sources.labelled import read_labelled
from logvigil.sources.scratch import resolve_output_folder
from logvigil.sources.tables import (
    collect_bounded,
    constant_table,
    read_side_table,
    training_classes,
)
from logvigil.sources.topics import open_topic


def deploy_trained_forests(
    spark: SparkSession, source: str, *, output: str | None = None
) -> DataFrame:
    """Train both random forests on all class examples and publish a new ``detectors`` directory.

    The models share a vocabulary, and the binary model treats every nonzero class as anomalous.
    ``output`` is published atomically with the three tables and both MLlib models. Returns the
    table of tree nodes.
    """
    output = resolve_output_folder(spark, output)
    with files.published(spark, output) as staging_dir:
        classes = training_classes(spark, source)
        examples = class_examples(read_labelled(spark, source), classes)
        training = TrainingSet.prepare(examples, classes)
        binary_nodes, multiclass_nodes = run_concurrently(
            spark,
            [
                partial(_fit_forest_nodes, training.as_binary(), BINARY, staging_dir),
                partial(_fit_forest_nodes, training, MULTICLASS, staging_dir),
            ],
        )
        tables = {
            "saved_forest_nodes": binary_nodes + multiclass_nodes,
            "class_names": classes.items(),
            "saved_vocabulary": [
                (field, term, index)
                for field, terms in training.vocabularies.items()
                for index, term in enumerate(terms)
            ],
        }
        for name, rows in tables.items():
            table = constant_table(spark, rows, TABLE_SCHEMAS[name])
            table.hint("rebalance").write.parquet(f"{staging_dir}/{name}.parquet")
    return read_side_table(spark, output, "saved_forest_nodes")


def deploy_saved_detector(
    spark: SparkSession, source: str, *, output: str
) -> DataFrame:
    """Deploy the detector saved at ``source`` to a ``detectors`` directory without retraining.

    Supports any model type or size, and scores are unchanged. The number of classes determines
    whether it is deployed as the binary or multiclass detector; the other can be added later.
    Returns the detector's classes.
    """
    detector = Detector.load(spark, source)
    name = BINARY if len(detector.class_names) == 2 else MULTICLASS
    files.require_absent(spark, f"{output}/saved_vocabulary.parquet")
    files.require_absent(spark, f"{output}/{name}")
    classes = constant_table(
        spark, detector.class_names.items(), TABLE_SCHEMAS["class_names"]
    )
    if name == MULTICLASS:
        classes.hint("rebalance").write.parquet(f"{output}/class_names.parquet")
    detector.save(spark, f"{output}/{name}")
    return classes


def shadow_candidate_detectors(
    spark: SparkSession,
    source: str,
    *,
    detectors: str | None = None,
    candidate: str | None = None,
    strip_protocol: bool = False,
) -> DataFrame:
    """Score stored messages with deployed and candidate detectors, and count prediction changes.

    Holdout metrics do not show how many alerts a rollout would add or suppress on real traffic.
    ``candidate`` is a ``detectors`` directory. If omitted, ``deploy_trained_forests`` builds one
    from the labelled table in the data directory.
    """
    names = (BINARY, MULTICLASS)
    deployed = load_detectors(spark, detectors or source, *names)
    requests = to_requests(open_topic(spark, source).read(), strip_protocol)
    if candidate is None:
        candidate = resolve_output_folder(spark)
        deploy_trained_forests(spark, source, output=candidate)
    variants = {
        "deployed": deployed,
        "candidate": load_detectors(spark, candidate, *names),
    }
    for variant, models in variants.items():
        requests = models.verdicts(
            requests, **{f"{variant}_{name}": name for name in names}
        )
    return count_prediction_changes(requests, names, *variants)


def _fit_forest_nodes(training: TrainingSet, detector: str, folder: str) -> list[tuple]:
    """Fit and save a random forest, then read its nodes, which MLlib only exposes once saved."""
    spark = training.rows.sparkSession
    training.fit(RANDOM_FOREST).save(spark, f"{folder}/{detector}")
    nodes = spark.read.parquet(f"{folder}/{detector}/stages/*_RandomForest*/data")
    trees: dict[int, dict[int, Row]] = {}
    for node in collect_bounded(
        nodes.select("treeID", "nodeData.*"), MAX_NODES, "tree nodes"
    ):
        trees.setdefault(node.treeID, {})[node.id] = node
    return [
        (detector, tree_no, *node)
        for tree_no, tree in trees.items()
        if sum(tree[0].impurityStats)
        for node in _traverse_subtree(tree, node_id=0, node_no=1)
    ]


def _traverse_subtree(
    tree: Mapping[int, Row], node_id: int, node_no: int
) -> Iterator[tuple]:
    node = tree[node_id]
    class_counts = [round(count) for count in node.impurityStats]
    if node.leftChild < 0:
        yield node_no, None, None, None, class_counts
        return
    feature = FEATURES[node.split.featureIndex]
    split_values = node.split.leftCategoriesOrThreshold
    if feature in TEXT_FIELDS:
        yield node_no, feature, None, [
            int(index) for index in split_values
        ], class_counts
    else:
        yield node_no, feature, split_values[0], None, class_counts
    yield from _traverse_subtree(tree, node.leftChild, 2 * node_no)
    yield from _traverse_subtree(tree, node.rightChild, 2 * node_no + 1)
