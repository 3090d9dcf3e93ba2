"""A small autoencoder, trained by averaging parameters across partitions after each epoch."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logvigil.session import task_count
from logvigil.sources.scratch import checkpoint

HIDDEN_LAYERS = (12, 4, 12)
BATCH_ROWS = 128
LEARNING_RATE = 0.01

_ADAM_DECAYS = (0.9, 0.99)


@dataclass(frozen=True)
class Autoencoder:
    """A network with tanh hidden layers and a linear output, stored as a flat parameter vector."""

    layers: tuple[int, ...]
    parameters: np.ndarray

    @classmethod
    def fit(
        cls,
        points: DataFrame,
        input_dim: int,
        shuffle_key: Column,
        epochs: int,
        seed: int,
        batch_size: int = BATCH_ROWS,
    ) -> "Autoencoder":
        """Train on the ``point`` column, an array of ``input_dim`` standardised features.

        Rows are partitioned and sorted by the random ``shuffle_key``, so all partitions see the
        same distribution. In each epoch, every partition runs Adam from the shared parameters in
        mini-batches of ``batch_size``, and Spark averages the results weighted by row count. Only
        the parameters are collected to the driver.
        """
        num_tasks = task_count(points.count())
        df = points.select(
            F.col("point").cast("array<float>"), shuffle_key.alias("lot")
        )
        df = checkpoint(
            df.repartition(num_tasks, "lot").sortWithinPartitions("lot").drop("lot")
        )

        layers = (input_dim, *HIDDEN_LAYERS, input_dim)
        rng = np.random.default_rng(seed)
        parameters = np.concatenate(
            [
                rng.normal(0, rows**-0.5, rows * cols)
                for rows, cols in _weight_shapes(layers)
            ]
        ).astype(np.float32)
        for epoch in range(epochs):
            lr = LEARNING_RATE * (1 - epoch / epochs)
            train_fn = _make_partition_trainer(layers, parameters, lr, batch_size)
            partition_params = df.mapInArrow(
                train_fn, "place bigint, value float, rows bigint"
            )
            weighted_mean = F.sum(F.col("value") * F.col("rows")) / F.sum("rows")
            parameters = parameters.copy()
            for index, value in (
                partition_params.groupBy("place").agg(weighted_mean).collect()
            ):
                parameters[index] = value
        return cls(layers, parameters)

    def squared_errors(self, point: Column) -> Column:
        """Return the squared reconstruction error of each feature."""
        forward = _make_forward_fn(self.layers)
        parameters = self.parameters
        dim = self.layers[0]

        @F.arrow_udf("array<double>")
        def reconstruction_errors(points: pa.Array) -> pa.Array:
            inputs = points.flatten().to_numpy().reshape(-1, dim)
            errors = (forward(parameters, inputs)[1][-1] - inputs) ** 2
            offsets = np.arange(0, errors.size + 1, dim, dtype=np.int32)
            return pa.ListArray.from_arrays(offsets, errors.ravel())

        return reconstruction_errors(point)


def _weight_shapes(layers: tuple[int, ...]) -> list[tuple[int, int]]:
    return [(fan_in + 1, fan_out) for fan_in, fan_out in pairwise(layers)]


# Task code is built as closures, so executors do not need this package installed.


def _make_forward_fn(layers: tuple[int, ...]):
    shapes = _weight_shapes(layers)
    split_indices = np.cumsum([rows * cols for rows, cols in shapes])[:-1]

    def forward(parameters: np.ndarray, inputs: np.ndarray):
        """Return each layer's weight matrix (last row is the bias) and its activations."""
        chunks = zip(np.split(parameters, split_indices), shapes, strict=True)
        weights = [chunk.reshape(shape) for chunk, shape in chunks]
        activations = [inputs]
        for matrix in weights:
            pre_activation = activations[-1] @ matrix[:-1] + matrix[-1]
            activations.append(
                pre_activation if matrix is weights[-1] else np.tanh(pre_activation)
            )
        return weights, activations

    return forward


def _make_gradient_fn(layers: tuple[int, ...]):
    forward = _make_forward_fn(layers)

    def compute_gradient(parameters: np.ndarray, inputs: np.ndarray) -> np.ndarray:
        """Compute the gradient of the Huber loss, which limits the influence of anomalies."""
        weights, activations = forward(parameters, inputs)
        delta = np.clip(activations[-1] - inputs, -1, 1) / len(inputs)
        grads = []
        for matrix, layer_input in zip(
            reversed(weights), reversed(activations[:-1]), strict=True
        ):
            grads += [delta.sum(axis=0), (layer_input.T @ delta).ravel()]
            delta = (delta @ matrix[:-1].T) * (1 - layer_input**2)
        return np.concatenate(grads[::-1])

    return compute_gradient


def _make_partition_trainer(
    layers: tuple[int, ...], init_params: np.ndarray, lr: float, batch_size: int
):
    compute_gradient = _make_gradient_fn(layers)
    beta1, beta2 = _ADAM_DECAYS

    def train_partition(batches):
        parameters = init_params.copy()
        first_moment = 0.0
        second_moment = 0.0
        num_rows = steps = 0
        for batch in batches:
            points = batch.column("point").flatten().to_numpy().reshape(-1, layers[0])
            num_rows += len(points)
            for start in range(0, len(points), batch_size):
                grad = compute_gradient(parameters, points[start : start + batch_size])
                steps += 1
                first_moment = beta1 * first_moment + (1 - beta1) * grad
                second_moment = beta2 * second_moment + (1 - beta2) * grad**2
                scale = np.sqrt(second_moment / (1 - beta2**steps)) + 1e-8
                parameters -= lr * first_moment / (1 - beta1**steps) / scale
        if num_rows:
            indices = np.arange(len(parameters))
            yield pa.record_batch(
                {
                    "place": indices,
                    "value": parameters,
                    "rows": np.full_like(indices, num_rows),
                }
            )

    return train_partition
