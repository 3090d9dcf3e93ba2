"""Unsupervised anomaly detection on unlabelled logs."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logvigil.anomalies import FIRST_ERROR_STATUS
from logvigil.functions.draws import DEFAULT_SEED, KeyedRandom
from logvigil.functions.log_lines import is_url
from logvigil.functions.times import MINUTE, to_epoch_units
from logvigil.models.autoencoder import BATCH_ROWS, Autoencoder
from logvigil.operators.features import standardise_features
from logvigil.operators.joins import lookup_join
from logvigil.operators.ordering import exact_quantile
from logvigil.operators.parsing import parse_timestamped_records
from logvigil.operators.reshape import compute_once
from logvigil.sources.logs import read_numbered_lines
from logvigil.sources.scratch import store

_OUTPUT_FIELDS = ("line_id", "ip", "time", "path", "status", "size")
# Reconstruction errors that match to nine decimal places are treated as ties.
_ERROR_SCALE = 1e9
_LARGE_RESPONSE_BYTES = 100_000

# Scaled to unit variance, a rare binary feature would outweigh all other features combined.
_MIN_STDDEV = 0.3


def autoencoder_anomaly_scores(
    spark: SparkSession,
    source: str,
    *,
    flagged_share: float = 0.015,
    epochs: int = 8,
    batch_rows: int = BATCH_ROWS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train an autoencoder on the log, and flag the requests with the highest reconstruction error.

    Every timestamped record gets its mean squared ``reconstruction_error``, the ``worst_feature``
    that contributes most to it, and ``is_anomaly``. Training makes ``epochs`` passes over all
    records, in mini-batches of ``batch_rows``.
    """
    features = _build_features(
        parse_timestamped_records(read_numbered_lines(spark, source))
    )
    feature_names = [name for name in features.columns if name not in _OUTPUT_FIELDS]
    scaled_vector = standardise_features(
        features, [F.col(name) for name in feature_names], _MIN_STDDEV
    )
    scaled_features = features.withColumn("point", scaled_vector)

    random_key = KeyedRandom(seed, "line_id").fraction("order")
    autoencoder = Autoencoder.fit(
        scaled_features, len(feature_names), random_key, epochs, seed, batch_rows
    )

    errors = F.col("errors")
    max_error_position = F.array_position(errors, F.array_max(errors)).cast("int")
    scored = compute_once(
        scaled_features, errors=autoencoder.squared_errors(F.col("point"))
    ).select(
        *_OUTPUT_FIELDS,
        (sum(errors[i] for i in range(len(feature_names))) / len(feature_names)).alias(
            "reconstruction_error"
        ),
        F.element_at(F.lit(feature_names), max_error_position).alias("worst_feature"),
    )
    scored = store(scored)
    return scored.withColumn(
        "is_anomaly", _is_top_anomaly(scored, flagged_share, random_key)
    )


def _build_features(records: DataFrame) -> DataFrame:
    """Build the autoencoder's inputs: per-request features and the site's per-minute rate."""
    status = F.col("status")
    path = F.col("path")
    size = F.coalesce("size", F.lit(0))
    feature_exprs = {
        "response_size": F.log1p(size),
        "large_response": F.log1p(size / _LARGE_RESPONSE_BYTES),
        "redirected": status.between(300, FIRST_ERROR_STATUS - 1),
        "client_error": status.between(FIRST_ERROR_STATUS, 499),
        "server_error": status >= 500,
        "not_get": F.col("method") != "GET",
        "path_length": F.log10(F.length(path) + 1),
        "path_depth": F.log1p(F.length(path) - F.length(F.replace(path, F.lit("/")))),
        "has_query": path.contains("?"),
        "referrer_length": F.log10(F.length("referrer") + 1),
        "referrer_is_link": is_url(F.col("referrer")),
        "agent_length": F.log10(F.length("user_agent") + 1),
        "agent_is_link": is_url(F.col("user_agent")),
    }
    requests = store(
        records.select(
            *_OUTPUT_FIELDS,
            to_epoch_units(F.col("time"), MINUTE).alias("minute"),
            *(expr.cast("double").alias(name) for name, expr in feature_exprs.items()),
        )
    )
    rates = requests.groupBy("minute").agg(F.log(F.count("*")).alias("site_rate"))
    return lookup_join(requests, rates, ["minute"]).drop("minute")


def _is_top_anomaly(scored: DataFrame, fraction: float, tiebreaker: Column) -> Column:
    """Flag roughly the top ``fraction`` of rows by error; ``tiebreaker`` resolves threshold ties."""
    error = F.floor(F.col("reconstruction_error") * _ERROR_SCALE)
    threshold = exact_quantile(scored, error, 1 - Fraction(fraction))
    if threshold is None:
        return F.lit(False)
    is_above = error > threshold
    is_tied = error == threshold
    row_count, above_count, tied_count = scored.agg(
        F.count("*"), F.count_if(is_above), F.count_if(is_tied)
    ).first()
    return is_above | (
        is_tied & (tiebreaker < (fraction * row_count - above_count) / tied_count)
    )
