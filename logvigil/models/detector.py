"""A trained detector: vocabularies, classifier and class names in one MLlib pipeline."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logvigil.functions.lookups import lookup_class_name
from logvigil.operators.reshape import compute_once
from logvigil.sources import files


@dataclass(frozen=True)
class Detector:
    """A complete scoring pipeline, saved as one unit so that its stages cannot be mismatched."""

    model: PipelineModel

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Detector":
        if not files.exists(spark, f"{path}/metadata"):
            raise FileNotFoundError(f"{path} holds no saved detector")
        return cls(PipelineModel.load(path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the detector atomically to a new path."""
        with files.published(spark, path) as temp_path:
            self.model.save(temp_path)

    @property
    def class_names(self) -> dict[int, str]:
        return dict(enumerate(self.model.stages[-1].getLabels()))

    def score(self, requests: DataFrame) -> DataFrame:
        """Add the ``classify`` output to a batch or streaming DataFrame with the feature columns."""
        return self.classify(self.encode(requests))

    def encode(self, requests: DataFrame) -> DataFrame:
        """Add the ``features`` vector. Null and unseen strings map to their field's last index."""
        encoder = PipelineModel(self.model.stages[: self._first_classifier_stage])
        return encoder.transform(requests).select(*requests.columns, "features")

    def classify(self, encoded: DataFrame) -> DataFrame:
        """Replace the ``features`` vector with the prediction columns.

        These are the most probable class as ``prediction`` and ``predicted_category``, its
        ``probability``, and the ``probabilities`` and ``raw_scores`` of all classes. Ties go to
        the lowest index. Raw scores are on the classifier's own scale, such as votes or margins.
        """
        classifier = PipelineModel(self.model.stages[self._first_classifier_stage : -1])
        scored = compute_once(
            classifier.transform(encoded), probabilities=vector_to_array("probability")
        )
        class_names = self.class_names
        probabilities = F.col("probabilities")
        if len(class_names) == 2:
            prediction = (probabilities[1] > 0.5).cast("int")
        else:
            prediction = (
                F.array_position(probabilities, F.array_max(probabilities)).cast("int")
                - 1
            )
        return scored.select(
            *encoded.drop("features").columns,
            prediction.alias("prediction"),
            lookup_class_name(prediction, class_names).alias("predicted_category"),
            F.get(probabilities, prediction).alias("probability"),
            probabilities,
            vector_to_array("rawPrediction").alias("raw_scores"),
        )

    def add_verdict(
        self,
        requests: DataFrame,
        output_col: str,
        verdict: Column,
        features: Column | None = None,
    ) -> DataFrame:
        """Add one column derived from the ``score`` output, so detectors can run in a single pass.

        Pass ``features`` to reuse a precomputed vector instead of calling ``encode``.
        """
        if features is None:
            encoded = self.encode(requests)
        else:
            encoded = requests.withColumn("features", features)
        return self.classify(encoded).select(
            *requests.columns, verdict.alias(output_col)
        )

    def encodes_like(self, other: "Detector") -> bool:
        """Return whether both detectors are known to produce identical ``features`` vectors."""
        return self._encoding == other._encoding

    @property
    def _encoding(self) -> list[tuple]:
        """The uid and explicitly set params of each encoding stage; both survive save and load."""
        return [
            (
                stage.uid,
                {p.name: stage.getOrDefault(p) for p in stage.params if stage.isSet(p)},
            )
            for stage in self.model.stages[: self._first_classifier_stage]
        ]

    @property
    def _first_classifier_stage(self) -> int:
        return [type(stage) for stage in self.model.stages].index(VectorAssembler) + 1


def add_verdicts(
    requests: DataFrame, verdicts: Mapping[str, tuple[Detector, Column]]
) -> DataFrame:
    """Apply ``add_verdict`` for each entry, reusing features across detectors fitted together."""
    scored, encoder = requests, None
    for output_col, (detector, verdict) in verdicts.items():
        if encoder is None or not detector.encodes_like(encoder):
            encoder = detector
            scored = encoder.encode(scored.drop("_shared")).withColumnRenamed(
                "features", "_shared"
            )
        scored = detector.add_verdict(
            scored, output_col, verdict, features=F.col("_shared")
        )
    return scored.drop("_shared")
