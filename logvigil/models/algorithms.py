"""Classification algorithms available for training a detector."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.feature import StandardScaler

from logvigil.operators.vocabulary import TREE_BINS

# A copy of ``label`` whose metadata declares all classes, even those absent from the training data.
DECLARED_LABEL = "declared_label"


@dataclass(frozen=True)
class Algorithm:
    """A classifier whose ``stages`` builds estimators from a feature count, class count and seed."""

    name: str
    title: str
    stages: Callable[[int, int, int], list[Estimator]]
    grows_trees: bool = False


def random_forest(num_trees: int = 20, max_depth: int = 5) -> Algorithm:
    """Configure a random forest with bootstrap sampling and Gini impurity.

    Node ids are not cached, so rows traverse the trees again at each level. At these depths,
    caching saves little time and more than doubles executor storage and task input.
    """

    def build_stages(features: int, classes: int, seed: int) -> list[Estimator]:
        forest = RandomForestClassifier(
            labelCol=DECLARED_LABEL,
            numTrees=num_trees,
            maxDepth=max_depth,
            maxBins=TREE_BINS,
            seed=seed,
        )
        return [forest]

    return Algorithm("random_forest", "Random Forest", build_stages, grows_trees=True)


def _logistic_regression(features: int, classes: int, seed: int) -> list[Estimator]:
    regression = LogisticRegression(maxIter=100, regParam=0.01)
    # With two declared classes and no anomalies in the data, MLlib would predict only anomalies.
    if classes > 2:
        regression.setFamily("multinomial").setLabelCol(DECLARED_LABEL)
    return [regression]


def _boosted_trees(features: int, classes: int, seed: int) -> list[Estimator]:
    return [
        GBTClassifier(
            maxIter=20, maxDepth=5, stepSize=0.1, maxBins=TREE_BINS, seed=seed
        )
    ]


def _perceptron(features: int, classes: int, seed: int) -> list[Estimator]:
    # Without scaling, epoch seconds saturate every hidden unit and the network fails to learn.
    scaler = StandardScaler(
        inputCol="features", outputCol="scaled_features", withMean=True
    )
    network = MultilayerPerceptronClassifier(
        featuresCol="scaled_features",
        layers=[features, 10, classes],
        blockSize=128,
        maxIter=100,
        seed=seed,
    )
    return [scaler, network]


RANDOM_FOREST = random_forest()
LOGISTIC_REGRESSION = Algorithm(
    "logistic_regression", "Logistic Regression", _logistic_regression
)
BOOSTED_TREES = Algorithm(
    "boosted_trees", "Gradient Boosted Tree", _boosted_trees, grows_trees=True
)
PERCEPTRON = Algorithm("perceptron", "MLP Classifier", _perceptron)

BINARY_ALGORITHMS = (RANDOM_FOREST, LOGISTIC_REGRESSION, BOOSTED_TREES, PERCEPTRON)
MULTICLASS_ALGORITHMS = (RANDOM_FOREST, LOGISTIC_REGRESSION, PERCEPTRON)
