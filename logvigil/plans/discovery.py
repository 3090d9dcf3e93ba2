"""Unsupervised analysis: response size baselines, attack networks and client clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logvigil.anomalies import FIRST_ERROR_STATUS
from logvigil.functions.draws import DEFAULT_SEED
from logvigil.functions.times import MINUTE, to_epoch_units
from logvigil.operators.clipping import clip_sizes
from logvigil.operators.components import connected_components
from logvigil.operators.features import standardise_features
from logvigil.operators.joins import lookup_join, estimate_table_bytes
from logvigil.sources.labelled import read_labelled
from logvigil.sources.logs import read_records
from logvigil.sources.scratch import checkpoint


def fit_size_baselines(
    spark: SparkSession, source: str, *, min_requests: int = 30
) -> DataFrame:
    """Fit a response size baseline for each path using iterative sigma clipping.

    Uses only status 200 responses, for paths with at least ``min_requests`` of them. Sizes more
    than three standard deviations above the mean of the remaining sizes are removed until no
    outliers are left.
    """
    records = read_records(spark, source)
    return clip_sizes(
        records.filter(F.col("status") == 200).dropna(subset="size"), min_requests
    )


def link_attack_clients(spark: SparkSession, source: str) -> DataFrame:
    """Group DDoS source IPs into attack networks using connected components.

    IPs that hit the same path in the same minute are each linked to the minimum IP in that group.
    This gives the same components as linking every pair, with only one edge per IP.
    """
    attack_keys = ["path", "minute"]
    request_counts = checkpoint(
        read_labelled(spark, source)
        .filter(F.col("category") == "ddos")
        .dropna(subset=["ip", "time", "path"])
        .groupBy("ip", "path", to_epoch_units(F.col("time"), MINUTE).alias("minute"))
        .count()
    )
    size_bytes = estimate_table_bytes(request_counts)
    parents = request_counts.groupBy(*attack_keys).agg(F.min("ip").alias("parent"))
    edges = lookup_join(request_counts, parents, attack_keys, size=size_bytes).select(
        F.col("ip").alias("node"), "parent"
    )
    components = connected_components(edges.filter(F.col("node") != F.col("parent")))

    clients = checkpoint(
        request_counts.groupBy("ip")
        .agg(F.sum("count").alias("requests"))
        .join(components.withColumnRenamed("node", "ip"), "ip", "left")
        .withColumn("network", F.coalesce("parent", "ip"))
    )
    network_sizes = clients.groupBy("network").agg(F.count("*").alias("network_size"))
    with_sizes = lookup_join(clients, network_sizes, ["network"], size=size_bytes)
    return with_sizes.select("ip", "network", "network_size", "requests")


def cluster_client_behaviour(
    spark: SparkSession, source: str, *, clusters: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Cluster clients by volume, error rate, non-GET rate and path diversity to identify scanners.

    The four features are standardised and clustered with k-means. ``distance`` is the Euclidean
    distance to the cluster centroid, which measures how atypical a client is within its cluster.
    """
    clients = checkpoint(_build_client_features(read_records(spark, source)))
    if clients.isEmpty():
        return clients.withColumns({"cluster": F.lit(0), "distance": F.lit(0.0)})
    features = [
        F.log("requests"),
        *map(F.col, ("error_share", "non_get_share", "path_variety")),
    ]
    points = clients.withColumn("point", standardise_features(clients, features))
    points = points.withColumn("features", array_to_vector("point"))
    # The block solver fails when there are fewer distinct points than clusters.
    kmeans = KMeans(
        k=clusters, seed=seed, maxIter=100, solver="row", predictionCol="cluster"
    )
    clustered = kmeans.fit(points).transform(points)

    point, dims = F.col("point"), range(len(features))
    mean = F.array(*(F.avg(point[dim]) for dim in dims))
    centroids = clustered.groupBy("cluster").agg(mean.alias("centre"))
    distance = F.sqrt(sum((point[dim] - F.col("centre")[dim]) ** 2 for dim in dims))
    with_centroids = lookup_join(clustered, centroids, ["cluster"])
    return with_centroids.select(
        *clients.columns, "cluster", distance.alias("distance")
    )


def _build_client_features(records: DataFrame) -> DataFrame:
    request_count = F.count("*")
    return records.groupBy("ip").agg(
        request_count.alias("requests"),
        (F.count_if(F.col("status") >= FIRST_ERROR_STATUS) / request_count).alias(
            "error_share"
        ),
        (F.count_if(F.col("method") != "GET") / request_count).alias("non_get_share"),
        (F.count_distinct("path") / request_count).alias("path_variety"),
    )
