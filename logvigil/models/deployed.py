"""Deployed detectors: forests stored as tables, or saved models of any type and size."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logvigil.models.detector import Detector
from logvigil.models.saved_forest import SavedDetectors, WhatIf
from logvigil.schemas import FEATURES
from logvigil.sources import files
from logvigil.sources.tables import find_table


class DeployedModels:
    """Saved models with the same scoring interface as ``SavedDetectors``."""

    def __init__(self, detectors: Mapping[str, Detector]):
        self._detectors = detectors

    def score(self, requests: DataFrame, detector: str) -> DataFrame:
        return self.verdicts(requests, _verdict=detector).select(
            *requests.columns, "_verdict.*"
        )

    def verdicts(self, requests: DataFrame, **scenarios: str | WhatIf) -> DataFrame:
        verdict = F.struct(
            "prediction",
            F.get("raw_scores", "prediction").alias("raw_score"),
            "probability",
            F.col("probabilities")[0].alias("normal_probability"),
        )
        dtypes = dict(requests.dtypes)
        for name, scenario in scenarios.items():
            scenario = WhatIf(scenario) if isinstance(scenario, str) else scenario
            exprs = {field: F.col(field) for field in FEATURES} | dict(
                scenario.replaced
            )
            features = (
                expr.cast(dtypes[field]).alias(field) for field, expr in exprs.items()
            )
            model_input = requests.select(F.struct("*").alias("request"), *features)
            scored = self._detectors[scenario.detector].score(model_input)
            requests = scored.select("request.*", verdict.alias(name))
        return requests


def load_detectors(
    spark: SparkSession, model_dir: str, *names: str
) -> SavedDetectors | DeployedModels:
    """Load the named detectors from a directory, preferring tables because they score faster."""
    has_tables = find_table(spark, model_dir, "saved_vocabulary")
    if has_tables or not any(
        files.exists(spark, f"{model_dir}/{name}") for name in names
    ):
        return SavedDetectors.load(spark, model_dir, *names)
    return DeployedModels(
        {name: Detector.load(spark, f"{model_dir}/{name}") for name in names}
    )
