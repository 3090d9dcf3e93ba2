"""Score requests with the deployed detectors, which are stored as vocabulary and tree node tables.

Scoring avoids row-by-row tree traversal. For each feature value, a bitmask marks the leaves that
remain reachable; the AND of a request's eight masks has one bit set per tree (Lucchese et al.,
"QuickScorer", 2015). This takes a few vectorised operations per Arrow batch. The equivalent SQL
expression exceeds the JVM's method size limit for JIT compilation and runs several times slower.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache, reduce
from statistics import fmean
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from logvigil.schemas import FEATURES, NUMBER_FEATURES, TEXT_FIELDS
from logvigil.sources.tables import collect_bounded, read_side_table

BINARY = "binary"
MULTICLASS = "multiclass"

# Detectors are serialised to every task, so their table sizes are capped.
MAX_TERMS = 100_000
MAX_NODES = 20_000

_LEAVES_PER_MASK = 32
_TIE_TOLERANCE = 1e-12
_VERDICT_FIELDS = ("prediction", "raw_score", "probability", "normal_probability")
_VERDICT_SCHEMA = (
    "prediction int, raw_score double, probability double, normal_probability double"
)


@dataclass(frozen=True)
class WhatIf:
    """A what-if scoring scenario: a detector name and the feature overrides to apply."""

    detector: str
    replaced: Mapping[str, Column] = field(default_factory=dict)


class _LeafPath(NamedTuple):
    class_counts: list[int]
    reached_by: Mapping[str, np.ndarray]
    credits: np.ndarray


class _ForestTables(NamedTuple):
    masks: Mapping[str, np.ndarray]
    votes: np.ndarray
    credits: np.ndarray
    baseline: float


class SavedDetectors:
    """Saved random forest detectors that share one vocabulary."""

    def __init__(self, vocabulary: Sequence[Row], nodes: Sequence[Row]):
        # Bin each feature so that no split separates values within a bin: one bin per term or
        # threshold, plus a final bin for all other values, including nulls.
        self._listed, bin_values = {}, {}
        for name in TEXT_FIELDS:
            terms = [row for row in vocabulary if row.field == name]
            self._listed[name] = pa.array([row.term for row in terms], pa.string())
            bin_values[name] = np.array(
                [*(row.term_index for row in terms), len(terms)]
            )
        for name in NUMBER_FEATURES:
            thresholds = {node.threshold for node in nodes if node.feature == name} - {
                None
            }
            self._listed[name] = np.array(
                sorted(t for t in thresholds if not math.isnan(t))
            )
            bin_values[name] = np.append(self._listed[name], np.nan)
        self._forests = {
            name: _build_forest_tables(
                [node for node in nodes if node.detector == name], bin_values
            )
            for name in {node.detector for node in nodes}
        }

    @classmethod
    def load(cls, spark: SparkSession, folder: str, *names: str) -> "SavedDetectors":
        """Load the vocabulary and the named forests. Raise ``LookupError`` for a missing forest."""
        vocabulary = read_side_table(spark, folder, "saved_vocabulary")
        nodes = read_side_table(spark, folder, "saved_forest_nodes")
        detectors = cls(
            collect_bounded(vocabulary, MAX_TERMS, "saved terms"),
            collect_bounded(
                nodes.filter(F.col("detector").isin(*names)), MAX_NODES, "tree nodes"
            ),
        )
        for name in names:
            if name not in detectors._forests:
                raise LookupError(f"{folder} holds no saved detector {name!r}")
        return detectors

    def score(self, requests: DataFrame, detector: str) -> DataFrame:
        """Add a detector's ``prediction`` and score columns.

        ``raw_score`` and ``probability`` are the sum and mean of the trees' votes for the predicted
        class. ``normal_probability`` is the probability of class 0. Ties go to the lowest class.
        """
        return self.verdicts(requests, _verdict=detector).select(
            *requests.columns, "_verdict.*"
        )

    def verdicts(self, requests: DataFrame, **scenarios: str | WhatIf) -> DataFrame:
        """Score all scenarios in one pass, adding a struct of the ``score`` columns for each."""
        inputs = [(feature, F.col(feature)) for feature in FEATURES]
        specs = {}
        for name, scenario in scenarios.items():
            scenario = WhatIf(scenario) if isinstance(scenario, str) else scenario
            input_indices = dict(zip(FEATURES, range(len(FEATURES)), strict=True))
            for feature, column in scenario.replaced.items():
                input_indices[feature] = len(inputs)
                inputs.append((feature, column))
            specs[name] = (scenario.detector, list(input_indices.values()))
        udf = _make_scoring_udf(
            [name for name, _ in inputs], specs, self._listed, self._forests
        )
        return requests.select("*", F.inline(F.array(udf(*_cast_inputs(inputs)))))

    def explain(self, requests: DataFrame, detector: str) -> DataFrame:
        """Decompose the anomaly probability into a ``baseline`` and per-feature ``contributions``.

        Each split on a decision path changes the fraction of anomalous training rows. That change
        is attributed to the split feature and averaged over the trees.
        """
        masks, _, leaf_contributions, baseline = self._forests[detector]
        assign_bins, sum_leaf_values = _make_lookup_fns(self._listed)

        @F.arrow_udf("array<double>")
        def contributions(*columns: pa.Array) -> pa.Array:
            leaf_masks = (
                masks[name][assign_bins(name, c)] for name, c in zip(FEATURES, columns)
            )
            sums = sum_leaf_values(
                reduce(np.bitwise_and, leaf_masks), leaf_contributions
            )
            return pa.ListArray.from_arrays(
                np.arange(len(sums) + 1) * len(FEATURES), sums.ravel()
            )

        features = _cast_inputs((name, F.col(name)) for name in FEATURES)
        output_cols = {
            "baseline": F.lit(baseline),
            "contributions": contributions(*features),
        }
        return requests.withColumns(output_cols)


def _cast_inputs(inputs: Iterable[tuple[str, Column]]) -> list[Column]:
    return [
        column.cast("string" if name in TEXT_FIELDS else "double")
        for name, column in inputs
    ]


def _anomaly_probability(node: Row) -> float:
    return sum(node.class_counts[1:]) / sum(node.class_counts)


def _iter_leaf_paths(
    tree: Mapping[int, Row],
    bin_values: Mapping[str, np.ndarray],
    node_no: int,
    active_bins: Mapping,
    contributions: np.ndarray,
) -> Iterator[_LeafPath]:
    """Yield each leaf under a node, with the bins that reach it and its feature contributions.

    A missing child is treated as a leaf with its parent's class counts.
    """
    node = tree[node_no]
    if node.feature not in FEATURES:
        yield _LeafPath(node.class_counts, active_bins, contributions)
        return
    left_bins = _goes_left(node, bin_values[node.feature])
    for child_no, bins in ((2 * node_no, left_bins), (2 * node_no + 1, ~left_bins)):
        child_bins = {**active_bins, node.feature: active_bins[node.feature] & bins}
        if child_no in tree:
            delta = _anomaly_probability(tree[child_no]) - _anomaly_probability(node)
            child_contributions = contributions + delta * (
                np.array(FEATURES) == node.feature
            )
            yield from _iter_leaf_paths(
                tree, bin_values, child_no, child_bins, child_contributions
            )
        else:
            yield _LeafPath(node.class_counts, child_bins, contributions)


def _goes_left(node: Row, values: np.ndarray) -> np.ndarray:
    if node.feature in TEXT_FIELDS:
        return np.isin(
            values, [index for index in node.left_indices or () if index is not None]
        )
    return values <= (np.nan if node.threshold is None else node.threshold)


def _build_forest_tables(
    nodes: Sequence[Row], bin_values: Mapping[str, np.ndarray]
) -> _ForestTables:
    """Build the lookup tables used to score and explain a forest.

    Masks are indexed by feature, bin and leaf group; votes by group, leaf and class. A group holds
    one tree's leaves, or a subset if they do not fit in one mask. Each group ends with a sentinel
    row of zero votes, which is selected when the matching leaf is in another group.
    """
    trees: dict[int, dict[int, Row]] = {}
    for node in nodes:
        trees.setdefault(node.tree_no, {})[node.node_no] = node
    all_bins = {name: np.ones(len(bins), bool) for name, bins in bin_values.items()}
    groups = []
    for _, tree in sorted(trees.items()):
        leaves = list(
            _iter_leaf_paths(tree, bin_values, 1, all_bins, np.zeros(len(FEATURES)))
        )
        starts = range(0, len(leaves), _LEAVES_PER_MASK)
        groups += [leaves[start : start + _LEAVES_PER_MASK] for start in starts]

    masks = {
        name: np.zeros((len(bin_values[name]), len(groups)), np.uint32)
        for name in FEATURES
    }
    votes = np.zeros((len(groups), _LEAVES_PER_MASK + 1, len(nodes[0].class_counts)))
    contributions = np.zeros((len(groups), _LEAVES_PER_MASK + 1, len(FEATURES)))
    for group_no, group in enumerate(groups):
        for leaf_no, leaf in enumerate(group):
            votes[group_no, leaf_no] = np.divide(
                leaf.class_counts, sum(leaf.class_counts)
            )
            contributions[group_no, leaf_no] = leaf.credits / len(trees)
            for name, bins in leaf.reached_by.items():
                masks[name][:, group_no] |= bins.astype(np.uint32) << leaf_no
    baseline = fmean(_anomaly_probability(tree[1]) for tree in trees.values())
    return _ForestTables(masks, votes, contributions, baseline)


# The UDF closures capture only plain arrays, so executors do not need this package installed.


def _make_lookup_fns(feature_bins: Mapping):
    def assign_bins(name: str, values: pa.Array) -> np.ndarray:
        if name in TEXT_FIELDS:
            return (
                pc.index_in(values, feature_bins[name])
                .fill_null(len(feature_bins[name]))
                .to_numpy()
            )
        return np.searchsorted(
            feature_bins[name], values.to_numpy(zero_copy_only=False)
        )

    def sum_leaf_values(leaf_masks: np.ndarray, values: np.ndarray) -> np.ndarray:
        leaf_indices = np.ascontiguousarray(
            np.bitwise_count(leaf_masks - np.uint32(1)).T
        )
        sums = np.zeros((len(leaf_masks), values.shape[2]))
        for group_values, group_leaves in zip(values, leaf_indices, strict=True):
            sums += group_values.take(group_leaves, axis=0)
        return sums

    return assign_bins, sum_leaf_values


def _make_scoring_udf(
    features: Sequence[str], specs: Mapping, feature_bins: Mapping, forests: Mapping
):
    masks_by_detector = {name: forest.masks for name, forest in forests.items()}
    votes_by_detector = {name: forest.votes for name, forest in forests.items()}
    assign_bins, sum_leaf_values = _make_lookup_fns(feature_bins)

    def predict(leaf_masks: np.ndarray, votes: np.ndarray) -> pa.StructArray:
        scores = np.ascontiguousarray(sum_leaf_values(leaf_masks, votes).T)
        n_trees = scores.sum(axis=0).round()
        prediction = np.argmax(scores >= scores.max(axis=0) - _TIE_TOLERANCE, axis=0)
        raw_score = scores[prediction, np.arange(len(leaf_masks))]
        columns = [
            prediction.astype(np.int32),
            raw_score,
            raw_score / n_trees,
            scores[0] / n_trees,
        ]
        return pa.StructArray.from_arrays(columns, _VERDICT_FIELDS)

    @F.arrow_udf(", ".join(f"`{name}` struct<{_VERDICT_SCHEMA}>" for name in specs))
    def forest_verdicts(*columns: pa.Array) -> pa.Array:
        bins = [
            assign_bins(name, values)
            for name, values in zip(features, columns, strict=True)
        ]

        @cache
        def get_mask(detector: str, index: int) -> np.ndarray:
            return masks_by_detector[detector][features[index]].take(
                bins[index], axis=0
            )

        predictions = [
            predict(
                reduce(np.bitwise_and, (get_mask(name, i) for i in indices)),
                votes_by_detector[name],
            )
            for name, indices in specs.values()
        ]
        return pa.StructArray.from_arrays(predictions, list(specs))

    return forest_verdicts
