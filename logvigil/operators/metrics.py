"""Classification metrics. Each is computed in one pass for all models, grouped on ``by``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logvigil.functions.numbers import ratio, total, wide
from logvigil.operators.joins import lookup_join
from logvigil.operators.ordering import add_running_totals
from logvigil.operators.sketches import quantile_ranks, aggregate_sketches
from logvigil.sources.scratch import checkpoint

RATE_METRICS = ("accuracy", "precision", "recall", "f1")

# A nine-step binary search covers 511 bin edges, which define 1,023 bins.
_BIN_SEARCH_DEPTH = 9
_BIN_EDGE_SKETCH_SIZE = 4_096


def _f1(tp: Column, predicted: Column, support: Column) -> Column:
    return ratio(2 * tp, predicted + support)


def is_number(column: str) -> Column:
    """Return whether a value is neither null nor NaN."""
    return F.col(column).isNotNull() & ~F.isnan(column)


def format_metric(metric: Column) -> Column:
    """Format a metric as a string with three decimal places for reports."""
    return F.round(metric, 3).cast("decimal(10,3)").cast("string")


def confusion_counts(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count ``tp``, ``tn``, ``fp`` and ``fn`` from ``label`` and ``prediction`` (1 is positive)."""
    cells = {"tp": (1, 1), "tn": (0, 0), "fp": (0, 1), "fn": (1, 0)}
    return scored.groupBy(*by).agg(
        *(
            F.count_if(
                (F.col("label") == label) & (F.col("prediction") == prediction)
            ).alias(name)
            for name, (label, prediction) in cells.items()
        )
    )


def binary_metrics(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall and F1 (0 on a zero denominator)."""
    tp, tn, fp, fn = (F.col(name) for name in ("tp", "tn", "fp", "fn"))
    return confusion_counts(scored, by).withColumns(
        {
            "accuracy": ratio(tp + tn, tp + tn + fp + fn),
            "precision": ratio(tp, tp + fp),
            "recall": ratio(tp, tp + fn),
            "f1": _f1(tp, tp + fp, tp + fn),
        }
    )


def multiclass_metrics(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute accuracy and support-weighted precision, recall and F1.

    Also returns three row counts: ``scored`` (all scored rows), ``normal_rows`` (label is 0) and
    ``predicted_anomalies`` (prediction is not 0).
    """
    confusion = scored.groupBy(*by, "label", "prediction").agg(
        F.count_if(is_number("label") & is_number("prediction")).alias("rows")
    )
    unpivoted = confusion.withColumn(
        "is_hit", F.col("label") == F.col("prediction")
    ).unpivot([*by, "rows", "is_hit"], ["label", "prediction"], "side", "class")
    row_count = F.col("rows")
    is_label = F.col("side") == "label"
    class_counts = unpivoted.groupBy(*by, "class").agg(
        total(F.when(is_label, row_count)).alias("labelled"),
        total(F.when(~is_label, row_count)).alias("predicted"),
        total(F.when(is_label & F.col("is_hit"), row_count)).alias("hits"),
    )
    tp = F.col("hits")
    support = F.col("labelled")
    predicted = F.col("predicted")
    accuracy = ratio(F.sum(tp), F.sum(support))
    return class_counts.groupBy(*by).agg(
        F.sum(support).alias("scored"),
        total(F.when(F.col("class") == 0, support)).alias("normal_rows"),
        total(F.when(F.col("class") != 0, predicted)).alias("predicted_anomalies"),
        accuracy.alias("accuracy"),
        ratio(F.sum(support * ratio(tp, predicted)), F.sum(support)).alias("precision"),
        accuracy.alias("recall"),
        ratio(F.sum(support * _f1(tp, predicted, support)), F.sum(support)).alias("f1"),
    )


def count_prediction_changes(
    predictions: DataFrame, detectors: Sequence[str], before: str, after: str
) -> DataFrame:
    """Count requests per detector and pair of ``before`` and ``after`` predictions.

    Predictions are read from the columns ``<before>_<detector>`` and ``<after>_<detector>``.
    """
    prediction_pairs = [
        F.struct(
            F.lit(name).alias("detector"),
            *(
                F.col(f"{variant}_{name}.prediction").alias(variant)
                for variant in (before, after)
            ),
        )
        for name in detectors
    ]
    counts = (
        predictions.select(F.inline(F.array(*prediction_pairs)))
        .groupBy("detector", before, after)
        .agg(F.count("*").alias("requests"))
    )
    total_requests = F.sum("requests").over(Window.partitionBy("detector"))
    return counts.withColumn("share", F.col("requests") / total_requests)


def _is_rankable() -> Column:
    return F.col("label").isin(0, 1) & is_number("raw_score")


def _count_by_level(scored: DataFrame, by: Sequence[str], level: Column) -> DataFrame:
    """Count positives and negatives per group and score level. Unrankable rows get a null level."""
    return scored.groupBy(*by, F.when(_is_rankable(), level).alias("level")).agg(
        F.count_if(_is_rankable() & (F.col("label") == 1)).alias("positives"),
        F.count_if(_is_rankable() & (F.col("label") == 0)).alias("negatives"),
    )


def _area_under_curve(levels: DataFrame, by: Sequence[str]) -> DataFrame:
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    doubled_area = wide(F.col("positives")) * (
        2 * F.col("negatives_up_to") - F.col("negatives")
    )
    pair_count = positives.cast("double") * negatives
    return levels.groupBy(*by).agg(
        positives.alias("positives"),
        negatives.alias("negatives"),
        F.try_divide(F.sum(doubled_area).cast("double"), 2 * pair_count).alias("auc"),
    )


def roc_auc(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the exact ROC AUC of ``raw_score``, or null if either class is absent."""
    levels = _count_by_level(scored, by, F.col("raw_score"))
    ranked = add_running_totals(
        levels, by, ["level"], sums={"negatives_up_to": F.col("negatives")}
    )
    return _area_under_curve(ranked, by)


def binary_quality(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return ``binary_metrics`` joined with the exact ``auc``."""
    return binary_metrics(scored, by).join(
        roc_auc(scored, by).select(*by, "auc"), list(by)
    )


def binned_auc(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Approximate ``roc_auc`` to within 0.002 using 1,023 bins, without sorting the scores.

    Bin edges are quantiles of the positive-class scores, and a score equal to an edge gets its own
    bin. Only bins between edges can misrank a pair, and each of those holds at most about 1/512 of
    the positives, regardless of score scale, ties or class balance.
    """
    num_quantiles = 2**_BIN_SEARCH_DEPTH
    score, edges = F.col("raw_score"), F.col("edges")
    sketches = aggregate_sketches(
        scored.filter(_is_rankable() & (F.col("label") == 1)),
        by,
        {"sketch": F.kll_sketch_agg_double(score, _BIN_EDGE_SKETCH_SIZE)},
        lambda sketch: F.kll_merge_agg_double(sketch, _BIN_EDGE_SKETCH_SIZE),
    )
    quantiles = F.kll_sketch_get_quantile_double(
        "sketch", quantile_ranks(num_quantiles)
    )
    binned = lookup_join(
        scored, sketches.select(*by, quantiles.alias("edges")), by, "left"
    )

    edges_below = F.col("edges_below")
    binned = binned.withColumn("edges_below", F.lit(0))
    for bit in reversed(range(_BIN_SEARCH_DEPTH)):
        step = F.when(
            F.get(edges, edges_below + (2**bit - 1)) < score, 2**bit
        ).otherwise(0)
        binned = binned.withColumn("edges_below", edges_below + step)
    on_edge = F.get(edges, edges_below).eqNullSafe(score).cast("int")

    levels = _count_by_level(binned, by, 2 * edges_below + on_edge)
    cumulative_negatives = F.sum("negatives").over(
        Window.partitionBy(*by).orderBy("level")
    )
    return _area_under_curve(
        levels.withColumn("negatives_up_to", cumulative_negatives), by
    )


def threshold_curve(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute metrics at each distinct score threshold; ``is_best`` flags the highest F1."""
    rankable = scored.filter(_is_rankable())
    levels = _count_by_level(rankable, by, F.col("raw_score"))
    alert_counts = add_running_totals(
        levels,
        by,
        [F.desc("level")],
        sums={"tp": F.col("positives"), "fp": F.col("negatives")},
    )
    class_counts = rankable.groupBy(*by).agg(
        F.count_if(F.col("label") == 1).alias("all_positives"),
        F.count_if(F.col("label") == 0).alias("all_negatives"),
    )
    tp, fp = F.col("tp"), F.col("fp")
    curve = checkpoint(
        lookup_join(alert_counts, class_counts, by).select(
            *by,
            F.col("level").alias("threshold"),
            tp,
            fp,
            ratio(tp, "all_positives").alias("recall"),
            ratio(fp, "all_negatives").alias("false_alarm_rate"),
            ratio(tp, tp + fp).alias("precision"),
            _f1(tp, tp + fp, F.col("all_positives")).alias("f1"),
        )
    )
    point = F.struct("f1", "threshold")
    with_best = lookup_join(
        curve, curve.groupBy(*by).agg(F.max(point).alias("best")), by
    )
    return with_best.withColumn("is_best", point == F.col("best")).drop("best")
