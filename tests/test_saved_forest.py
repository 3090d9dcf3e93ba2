import random
from fractions import Fraction

import pytest
from pyspark.sql import Row

from logvigil.models.saved_forest import SavedDetectors
from logvigil.plans.scoring import score_requests_batch
from logvigil.schemas import FEATURES, NUMBER_FEATURES, TEXT_FIELDS
from logvigil.sources.tables import constant_table, read_table
from tests.helpers import assert_matches_definition, write_table

Node = Row(
    "detector",
    "tree_no",
    "node_no",
    "feature",
    "threshold",
    "left_indices",
    "class_counts",
)
Term = Row("field", "term", "term_index")

TERMS = "abcde"
REQUEST_SCHEMA = ", ".join(
    f"{f} {'string' if f in TEXT_FIELDS else 'bigint'}" for f in FEATURES
)


def generate_random_tree(rng, tree_no, node_no=1):
    feature = rng.choice(FEATURES) if node_no < 256 else None
    class_counts = [rng.randint(0, 2), rng.randint(0, 2), 1]
    threshold = rng.randint(2, 7)
    left_indices = rng.sample(range(6), 3)
    yield Node("deep", tree_no, node_no, feature, threshold, left_indices, class_counts)
    for child in (2 * node_no, 2 * node_no + 1):
        if feature and rng.random() < 0.9:
            yield from generate_random_tree(rng, tree_no, child)


def predict_tree_probabilities(tree, request):
    node = tree[1]
    while node.feature:
        value = request[node.feature]
        if node.feature in NUMBER_FEATURES:
            is_left = value is not None and value <= node.threshold
        else:
            is_left = (
                TERMS.index(value) if value in list(TERMS) else 5
            ) in node.left_indices
        child = tree.get(2 * node.node_no + (not is_left))
        if child is None:
            break
        node = child
    return [Fraction(count, sum(node.class_counts)) for count in node.class_counts]


def test_deep_tree_scores_match_reference_traversal(spark):
    rng = random.Random(5)
    trees = [
        {node.node_no: node for node in generate_random_tree(rng, tree_no)}
        for tree_no in range(4)
    ]
    vocabulary = [
        Term(field, term, n) for field in TEXT_FIELDS for n, term in enumerate(TERMS)
    ]
    detectors = SavedDetectors(
        vocabulary, [node for tree in trees for node in tree.values()]
    )
    requests = [
        rng.choices([*range(10), None], k=3)
        + rng.choices([*TERMS, "unlisted", None], k=5)
        for _ in range(1_000)
    ]

    scored_rows = detectors.score(
        constant_table(spark, requests, REQUEST_SCHEMA), "deep"
    ).collect()

    assert len(scored_rows) == len(requests)
    for row in scored_rows:
        scores = [
            sum(votes)
            for votes in zip(
                *(predict_tree_probabilities(tree, row) for tree in trees), strict=True
            )
        ]
        assert row.prediction == scores.index(max(scores))
        assert [
            row.raw_score,
            row.probability,
            row.normal_probability,
        ] == pytest.approx(
            [float(max(scores)), float(max(scores) / 4), float(scores[0] / 4)]
        )


def test_load_errors_identify_missing_detector_or_table(spark, awkward_data, tmp_path):
    with pytest.raises(LookupError, match="no saved detector 'other'"):
        SavedDetectors.load(spark, awkward_data, "binary", "other")
    with pytest.raises(FileNotFoundError, match="saved_vocabulary"):
        SavedDetectors.load(spark, str(tmp_path), "binary")
    with pytest.raises(FileNotFoundError, match="saved_forest_nodes"):
        SavedDetectors.load(
            spark, write_table(tmp_path, "saved_vocabulary", []), "binary"
        )


def test_scoring_does_not_require_label_columns(spark, awkward_data, tmp_path):
    path = str(tmp_path / "unlabelled.parquet")
    labelled_df = read_table(spark, awkward_data, "labelled_requests")
    labelled_df.drop("anomalous", "category").write.parquet(path)
    scored_df = score_requests_batch(spark, path, detectors=awkward_data)
    assert_matches_definition(scored_df, "score_requests_batch", awkward_data)
