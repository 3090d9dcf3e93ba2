"""Encode training examples once and fit multiple classifiers on them."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IndexToString, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logvigil.anomalies import BINARY_CLASSES
from logvigil.functions.draws import DEFAULT_SEED
from logvigil.models.algorithms import DECLARED_LABEL, Algorithm, random_forest
from logvigil.models.detector import Detector
from logvigil.models.shallow_forest import truncate_forest
from logvigil.operators.features import FEATURE_COLUMNS, INDEX_COLUMNS
from logvigil.operators.vocabulary import MAX_TERMS, top_terms, count_terms
from logvigil.schemas import TEXT_FIELDS
from logvigil.session import task_count
from logvigil.sources import files
from logvigil.sources.scratch import checkpoint, resolve_output_folder

# Tree split search runs one task per partition, and its cost does not depend on the row count.
_MIN_TASKS = 4
# A forest stores one weight per row per tree: with 20 trees, a task reads 0.2 kB per row.
_ROWS_PER_TASK = 250_000


@dataclass(frozen=True)
class TrainingSet:
    """Encoded training examples (``label`` and ``features``) and their fitted encoder."""

    rows: DataFrame
    vocabularies: Mapping[str, list[str]]
    encoder: PipelineModel
    class_names: Sequence[str]

    @classmethod
    def prepare(
        cls,
        examples: DataFrame,
        classes: Mapping[int, str],
        extra_features: Sequence[str] = (),
        for_trees: bool = True,
    ) -> "TrainingSet":
        """Fit the vocabularies on ``examples`` and encode them.

        The encoded rows are hash-partitioned by ``row_id`` and checkpointed because classifiers
        scan them repeatedly. This avoids partition skew and keeps row order, and therefore
        sampling, stable if an executor is lost.
        """
        count, vocabularies = _count_and_fit_vocabularies(examples)
        if not count:
            raise ValueError("there are no examples to train on")
        class_names = [
            classes.get(index, f"class {index}") for index in range(max(classes) + 1)
        ]
        if for_trees:
            # MLlib trees reject more categories than rows; reserve one category for unseen values.
            vocabularies = {
                field: terms[: count - 1] for field, terms in vocabularies.items()
            }
        columns = [*FEATURE_COLUMNS, *extra_features]
        assembler = VectorAssembler(inputCols=columns, outputCol="features")
        indexer = _build_indexer(examples.sparkSession, vocabularies)
        n_partitions = max(task_count(count, _ROWS_PER_TASK), _MIN_TASKS)
        partitioned_df = indexer.transform(examples).repartition(n_partitions, "row_id")
        encoded_df = (
            assembler.transform(partitioned_df.sortWithinPartitions("row_id"))
            .select("label", "features")
            .withMetadata("features", _feature_metadata(columns, vocabularies))
        )
        encoder = PipelineModel([indexer, assembler])
        return cls(checkpoint(encoded_df), vocabularies, encoder, class_names)

    def as_binary(self) -> "TrainingSet":
        """Return a copy with binary labels, treating every nonzero class as anomalous."""
        binary_df = self.rows.withColumn("label", (F.col("label") != 0).cast("int"))
        return replace(self, rows=binary_df, class_names=list(BINARY_CLASSES.values()))

    def encode(self, examples: DataFrame) -> DataFrame:
        """Apply the fitted encoder to ``examples`` for use with ``Detector.classify``."""
        return self.encoder.transform(examples).select("label", "features")

    def fit(self, algorithm: Algorithm, seed: int = DEFAULT_SEED) -> Detector:
        n_features = len(self.encoder.stages[-1].getInputCols())
        n_classes = len(self.class_names)
        metadata = {"ml_attr": {"type": "nominal", "num_vals": n_classes}}
        train_df = self.rows.select(
            "*", F.col("label").alias(DECLARED_LABEL, metadata=metadata)
        )
        model = Pipeline(stages=algorithm.stages(n_features, n_classes, seed)).fit(
            train_df
        )
        decoder = IndexToString(
            inputCol="prediction",
            outputCol="predicted_category",
            labels=self.class_names,
        )
        return Detector(PipelineModel([*self.encoder.stages, *model.stages, decoder]))

    def fit_forests(
        self, n_trees: int, depths: Sequence[int], seed: int = DEFAULT_SEED
    ) -> dict[int, Detector]:
        """Fit the deepest forest once and truncate it to each of ``depths``."""
        *encoder, forest, decoder = self.fit(
            random_forest(n_trees, max(depths)), seed
        ).model.stages
        spark = self.rows.sparkSession
        return {
            depth: Detector(
                PipelineModel(
                    [*encoder, truncate_forest(spark, forest, depth), decoder]
                )
            )
            for depth in depths
        }


def fit_and_save(
    examples: DataFrame,
    classes: Mapping[int, str],
    algorithm: Algorithm,
    output_dir: str | None,
    extra_features: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
) -> Detector:
    """Fit a detector on all ``examples`` and save it. Fail fast if the output path exists."""
    spark = examples.sparkSession
    path = f"{resolve_output_folder(spark, output_dir)}/{algorithm.name}"
    files.require_absent(spark, path)
    training_set = TrainingSet.prepare(
        examples, classes, extra_features, algorithm.grows_trees
    )
    detector = training_set.fit(algorithm, seed)
    detector.save(spark, path)
    return detector


def _count_and_fit_vocabularies(
    examples: DataFrame,
) -> tuple[int, dict[str, list[str]]]:
    """Return the example count and each text field's most frequent terms in index order.

    ``StringIndexer.fit`` would collect every distinct value on one node. Instead, values are
    counted and ranked on the executors, and only the top terms are collected. Counting the labels
    in the same pass gives the number of examples.
    """
    terms = top_terms(
        count_terms(examples, [*TEXT_FIELDS, "label"]), MAX_TERMS
    ).collect()
    terms.sort(key=lambda row: row.term_index)
    count = sum(row.occurrences for row in terms if row.field == "label")
    return count, {
        field: [row.term for row in terms if row.field == field]
        for field in TEXT_FIELDS
    }


def _build_indexer(
    spark: SparkSession, vocabularies: Mapping[str, list[str]]
) -> StringIndexerModel:
    """Build a single ``StringIndexerModel`` for all text fields.

    ``from_arrays_of_labels`` pads shorter label lists with nulls, which would shift the index of
    unseen values, so the lists are passed to the JVM as JSON instead.
    """
    labels = spark._jvm.com.fasterxml.jackson.databind.ObjectMapper().readValue(
        json.dumps(list(vocabularies.values())),
        spark._jvm.Class.forName("[[Ljava.lang.String;"),
    )
    indexer = StringIndexerModel(
        spark._jvm.org.apache.spark.ml.feature.StringIndexerModel(labels)
    )
    columns = [INDEX_COLUMNS[field] for field in vocabularies]
    return (
        indexer.setInputCols(list(vocabularies))
        .setOutputCols(columns)
        .setHandleInvalid("keep")
    )


def _feature_metadata(
    columns: list[str], vocabularies: Mapping[str, list[str]]
) -> dict:
    """Build MLlib vector metadata with the index and cardinality of each categorical feature."""
    nominal_attrs = [
        {"idx": columns.index(INDEX_COLUMNS[field]), "num_vals": len(terms) + 1}
        for field, terms in vocabularies.items()
    ]
    return {"ml_attr": {"attrs": {"nominal": nominal_attrs}, "num_attrs": len(columns)}}
