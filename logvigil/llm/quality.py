"""A quality classifier: a regularised quadratic discriminant over document statistics.

Each class is a Gaussian with its own covariance, shrunk as in Friedman, "Regularized Discriminant
Analysis" (1989). That suits the task: good prose is one tight cluster, while junk strays from it
in many directions. Fitting needs only the first two moments of each class, which are summed in
the cluster over all labelled documents. Scoring is a map over the texts.
"""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logvigil.llm.arrays import (
    TextBuffer,
    to_text_buffer,
    count_ngrams,
    split_words,
    text_batches,
)
from logvigil.llm.corpus import text_or_empty
from logvigil.llm.memory import limit_arrow_batch_size, release_memory

DEFAULT_THRESHOLD = 0.7

# Kinds of bytes whose shares are measured. The rest, letters in lower case or beyond ASCII, follow.
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "spaces": " \t\r",
    "line_ends": "\n",
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*+<=>@[\\]^_`{|}~",
}
_BYTE_CLASS_LOOKUP = np.zeros(256, np.uint8)
for _number, _members in enumerate(_BYTE_CLASSES.values(), 1):
    _BYTE_CLASS_LOOKUP[list(_members.encode())] = _number

STATISTICS = (
    "words",
    "word_length",
    *_BYTE_CLASSES,
    "short_words",
    "long_words",
    "repeated_words",
    "repeated_trigrams",
)
_SHORT_WORD_BYTES, _LONG_WORD_BYTES = 3, 12
# Repetition is measured as if a text had so many more words, since a short one proves little.
_FRESH_WORDS = 100
_BATCH_BYTES = 2**20
_MIN_VARIANCE = 1e-4


class Gaussian(NamedTuple):
    """A class density, kept as the inverse of its covariance's Cholesky factor."""

    mean: np.ndarray
    whitener: np.ndarray
    log_scale: float

    def log_density(self, points: np.ndarray) -> np.ndarray:
        """The log of prior times density, up to a constant that all classes share."""
        whitened = np.einsum("ij,kj->ik", points - self.mean, self.whitener)
        return self.log_scale - 0.5 * np.square(whitened).sum(axis=1)


class QualityModel(NamedTuple):
    """The two fitted classes, and the number of examples of each."""

    bad: Gaussian
    good: Gaussian
    examples: tuple[int, int]

    def score(self, text: Column) -> Column:
        """The probability that a text is good. One without words, or null, scores 0."""

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            points = text_statistics(texts)
            log_odds = self.good.log_density(points) - self.bad.log_density(points)
            has_words = points[:, STATISTICS.index("words")] > 0
            return pa.array(np.exp(-np.logaddexp(0, -log_odds)) * has_words)

        return quality_score(text)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, pooling: float = 0.5, shrinkage: float = 0.01
) -> QualityModel:
    """Fit on all documents that ``labels`` (``doc_id``, ``quality``) marks as 0 or 1.

    Each covariance moves towards the pooled one by ``pooling``, and then by ``shrinkage`` towards
    the diagonal of the overall variances, which keeps it invertible. Null ids and labels are
    ignored, a repeated label counts once, and a document with both labels is an example of both
    classes. If a class has no example, all texts score the smoothed share of good examples.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError("pooling must be in [0, 1] and shrinkage in (0, 1]")
    limit_arrow_batch_size(docs.sparkSession)
    moments = _class_moments(docs, labels)
    counts = moments[:, 0, 0]
    priors = (counts + 1) / (counts.sum() + 2)
    overall = _mean_and_covariance(moments.sum(axis=0))
    classes = [
        _mean_and_covariance(own) if counts.all() else overall for own in moments
    ]
    pooled = sum(prior * covariance for prior, (_, covariance) in zip(priors, classes))
    diagonal = np.diag(np.maximum(np.diag(overall[1]), _MIN_VARIANCE))

    def density(prior: float, mean: np.ndarray, covariance: np.ndarray) -> Gaussian:
        blended = (1 - pooling) * covariance + pooling * pooled
        factor = np.linalg.cholesky((1 - shrinkage) * blended + shrinkage * diagonal)
        return Gaussian(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(np.diag(factor)).sum()
        )

    bad, good = (density(prior, *fitted) for prior, fitted in zip(priors, classes))
    return QualityModel(bad, good, (int(counts[0]), int(counts[1])))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """The rows that score at least ``threshold``; all rows if the model has not seen both classes.

    Each row is judged by its text alone, so null and repeated ids make no difference.
    """
    limit_arrow_batch_size(docs.sparkSession)
    return (
        docs.filter(model.score(text_or_empty()) >= threshold)
        if all(model.examples)
        else docs
    )


def text_statistics(texts: pa.Array) -> np.ndarray:
    """A row of ``STATISTICS`` for each text, transformed so as to be closer to normal."""
    parts = [
        _batch_statistics(to_text_buffer(texts[rows]))
        for rows in text_batches(_BATCH_BYTES, texts)
    ]
    release_memory()
    return np.concatenate([np.empty((0, len(STATISTICS))), *parts])


def _batch_statistics(texts: TextBuffer) -> np.ndarray:
    """Sizes are taken as logarithms, and shares as the arcsine of their root."""
    sizes = np.diff(texts.offsets)
    rows, kinds = len(sizes), len(_BYTE_CLASSES) + 1
    cells = np.repeat(np.arange(rows) * kinds, sizes) + _BYTE_CLASS_LOOKUP[texts.data]
    byte_counts = np.bincount(cells, minlength=rows * kinds).reshape(rows, kinds)[:, 1:]

    words = split_words(texts)
    owners = np.repeat(np.arange(rows), words.counts)

    def per_word(owners: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(owners, values, rows) / np.maximum(words.counts, 1)

    def repeated(size: int) -> np.ndarray:
        gram_owners, _, frequencies = count_ngrams(words, size)
        return np.bincount(gram_owners, frequencies - 1, rows) / (
            words.counts + _FRESH_WORDS
        )

    magnitudes = [words.counts, per_word(owners, words.lengths)]
    shares = [
        *(byte_counts.T / np.maximum(sizes, 1)),
        per_word(owners, words.lengths <= _SHORT_WORD_BYTES),
        per_word(owners, words.lengths >= _LONG_WORD_BYTES),
        repeated(1),
        repeated(3),
    ]
    return np.column_stack([*np.log1p(magnitudes), *np.arcsin(np.sqrt(shares))])


def _class_moments(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """For each class, the sum of the outer products of ``(1, *statistics)`` with itself."""
    width = len(STATISTICS)
    shape = (2, width + 1, width + 1)

    @F.arrow_udf("array<double>")
    def statistics(texts: pa.Array) -> pa.Array:
        offsets = np.arange(len(texts) + 1) * width
        return pa.ListArray.from_arrays(offsets, text_statistics(texts).ravel())

    def partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            points = batch["statistics"].flatten().to_numpy().reshape(-1, width)
            points = np.column_stack([np.ones(len(points)), points])
            for label in (0, 1):
                own = points[batch["quality"].to_numpy() == label]
                sums[label] += own.T @ own
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    known = labels.filter(F.col("quality").isin(0, 1)).select(
        "doc_id", F.col("quality").cast("int")
    )
    # Texts are measured before the join, so that only their statistics are shuffled.
    measured = docs.select("doc_id", statistics(text_or_empty()).alias("statistics"))
    # A broadcast would put both Python steps in one task, and leave two workers alive on each core.
    joined = measured.join(known.distinct().hint("merge"), "doc_id")
    examples = joined.select("quality", "statistics")
    cells = examples.mapInArrow(partial_sums, "cell long, value double")
    moments = np.zeros(shape)
    for cell, value in cells.groupBy("cell").sum("value").collect():
        moments.flat[cell] = value
    return moments


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    scaled = moments / max(moments[0, 0], 1)
    mean = scaled[0, 1:]
    return mean, scaled[1:, 1:] - np.outer(mean, mean)
