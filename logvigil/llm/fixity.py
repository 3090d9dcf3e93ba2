"""Audits replicas of a WARC collection with Merkle trees.

Leaves hash the stored bytes of each record. The levels above are increasingly wide offset ranges,
files, file groups, and a single root. A node's position depends only on offsets and file names, so
corruption in one branch leaves all other branches comparable. Each replica hashes its own files
once. If the roots match, the audit is complete; otherwise only the children of mismatched nodes are
compared, level by level, down to the records.
"""

from collections.abc import Iterator, Mapping
from functools import reduce
from itertools import accumulate, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from logvigil.llm.warc import digest_range, open_warc, scan_warc, split_warc_files
from logvigil.operators.joins import with_join_hint, estimate_table_bytes
from logvigil.sources import files
from logvigil.sources.scratch import resolve_output_folder, store

RECORD, FILE, GROUP, ROOT = 0, 3, 4, 5
# A node below the file level spans 2 ** bits offsets.
_RANGE_BITS = (0, 16, 23)
_FILE_GROUPS = 4_096
_SPLIT_BYTES = 2**27
_LEAVES_PER_BATCH = 4_096

_LEAF_SCHEMA = pa.schema(
    [
        ("digest", pa.binary()),
        ("file", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
        ("record_id", pa.string()),
        ("url", pa.string()),
    ]
)
# Nodes are keyed by level and name. For internal nodes, digest is the only meaningful leaf field.
_NODE_SCHEMA = pa.schema(
    [
        ("level", pa.int32()),
        ("name", pa.string()),
        ("parent", pa.string()),
        *_LEAF_SCHEMA,
    ]
)


def build_merkle_tree(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build a Merkle tree over the WARC files in a folder and persist it for later audits.

    Every byte is covered: a byte range that is not a valid record becomes a leaf with no record id.
    Empty files are treated as absent, and a collection with no files has no nodes. Large files are
    split across multiple tasks.
    """

    def hash_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splits = (split for batch in batches for split in batch.to_pylist())
        leaves = (leaf for split in splits for leaf in _scan_leaves(**split))
        while chunk := list(islice(leaves, _LEAVES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, _LEAF_SCHEMA)

    output = resolve_output_folder(spark, output)
    with files.published(spark, output) as staging_path:
        splits = split_warc_files(spark, folder, _SPLIT_BYTES)
        hashed = splits.mapInArrow(hash_splits, from_arrow_schema(_LEAF_SCHEMA))
        _with_node_names(hashed, RECORD).write.partitionBy("level").parquet(
            staging_path
        )
        leaves = read_merkle_tree(spark, staging_path).where(F.col("level") == RECORD)
        _, *upper_levels = accumulate(
            range(RECORD + 1, ROOT + 1), _build_parent_nodes, initial=leaves
        )
        reduce(DataFrame.union, upper_levels).write.partitionBy("level").parquet(
            staging_path, mode="append"
        )
    return read_merkle_tree(spark, output)


def read_merkle_tree(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_NODE_SCHEMA)).parquet(path)


def locate_corruption(trusted: DataFrame, replica: DataFrame) -> DataFrame:
    """Return the differences between the replica and trusted trees, or no rows if the roots match.

    Each finding has ``file``, ``offset``, ``length``, ``record_id``, ``url`` and a ``problem``:

    - ``altered``: different bytes are present at the record's expected offset.
    - ``missing``: nothing starts at that offset, e.g. because the file was truncated or deleted.
    - ``moved``: the record is intact at another offset, e.g. after bytes were lost or inserted.
    - ``unexpected``: the replica has an extra record or byte range, which the finding describes.
    """
    trees = {True: trusted, False: replica}
    nodes = reduce(
        DataFrame.union,
        (tree.withColumn("trusted", F.lit(flag)) for flag, tree in trees.items()),
    )
    children = nodes.where(F.col("level") == ROOT)
    for level in reversed(range(ROOT)):
        mismatched_parents = store(
            _differing(children).select(F.col("name").alias("parent"))
        )
        size_bytes = estimate_table_bytes(mismatched_parents)
        if not size_bytes:
            return _classify_mismatches(_differing(nodes.limit(0)))
        level_nodes = nodes.where(F.col("level") == level)
        children = level_nodes.join(
            with_join_hint(mismatched_parents, size_bytes), "parent", "left_semi"
        )
    return _classify_mismatches(store(_differing(children)))


def audit_replicas(
    spark: SparkSession, trusted: str, replicas: Mapping[str, str]
) -> DataFrame:
    """Return the ``locate_corruption`` findings for each named ``replica`` of a trusted folder."""
    if not replicas:
        raise ValueError("at least one replica is needed")
    trusted_tree = build_merkle_tree(spark, trusted)
    findings = (
        locate_corruption(trusted_tree, build_merkle_tree(spark, folder)).select(
            F.lit(name).alias("replica"), "*"
        )
        for name, folder in replicas.items()
    )
    return reduce(DataFrame.union, findings)


def _scan_leaves(path: str, file: str, start: int, stop: int) -> Iterator[dict]:
    with open_warc(path) as stream:
        for offset, length, headers, _ in scan_warc(stream, start, stop):
            yield {
                "digest": digest_range(stream, offset, length),
                "file": file,
                "offset": offset,
                "length": length,
                "record_id": headers.get("warc-record-id"),
                "url": headers.get("warc-target-uri"),
            }


def _with_node_names(nodes: DataFrame, level: int) -> DataFrame:
    """Add ``level``, and derive ``name`` and ``parent`` from a file and offset each node covers."""
    file = F.col("file")
    ranges = (
        F.concat_ws("@", file, F.shiftright("offset", bits)) for bits in _RANGE_BITS
    )
    group = (F.crc32(file) % _FILE_GROUPS).cast("string")
    name, parent = [*ranges, file, group, F.lit(""), F.lit("")][level : level + 2]
    return nodes.withColumns({"level": F.lit(level), "name": name, "parent": parent})


def _build_parent_nodes(children: DataFrame, level: int) -> DataFrame:
    """Build the nodes at ``level`` by hashing the digests and names of their children."""
    child_hash = F.sha2(F.concat("digest", F.col("name").cast("binary")), 256)
    child_hashes = F.sort_array(F.collect_set(child_hash))
    digest = F.unhex(F.sha2(F.concat_ws("", F.lit(level), child_hashes), 256)).alias(
        "digest"
    )
    location_aggs = (F.min(name).alias(name) for name in ("file", "offset"))
    return _with_node_names(
        children.groupBy("parent").agg(digest, *location_aggs), level
    )


def _differing(nodes: DataFrame) -> DataFrame:
    """Pair ``expected`` and ``found`` nodes by name, keeping mismatched or one-sided pairs."""
    node = F.struct("digest", "file", "offset", "length", "record_id", "url")

    def first_node_where(condition: Column) -> Column:
        return F.first(F.when(condition, node), ignorenulls=True)

    pairs = nodes.groupBy("name").agg(
        first_node_where(F.col("trusted")).alias("expected"),
        first_node_where(~F.col("trusted")).alias("found"),
    )
    return pairs.where(~F.col("expected.digest").eqNullSafe(F.col("found.digest")))


def _classify_mismatches(leaves: DataFrame) -> DataFrame:
    """Classify each mismatched leaf by looking up its digest among the file's other mismatches."""

    def with_match_count(
        df: DataFrame, side: str, other_side: str, count_col: str
    ) -> DataFrame:
        key = F.struct(f"{other_side}.file", f"{other_side}.digest").alias("key")
        counts = (
            leaves.where(F.col(other_side).isNotNull())
            .groupBy(key)
            .agg(F.count("*").alias(count_col))
        )
        # Give leaves that are absent on this side a unique join key to avoid skew.
        file = F.coalesce(f"{side}.file", "name").alias("file")
        keyed = df.withColumn("key", F.struct(file, f"{side}.digest"))
        return keyed.join(counts, "key", "left").drop("key")

    counted = with_match_count(leaves, "expected", "found", "found_elsewhere")
    counted = with_match_count(counted, "found", "expected", "expected_elsewhere")
    has_unknown_digest = (
        F.col("found").isNotNull() & F.col("expected_elsewhere").isNull()
    )
    problem = (
        F.when(F.col("expected").isNull(), F.when(has_unknown_digest, "unexpected"))
        .when(F.col("found_elsewhere").isNotNull(), "moved")
        .when(has_unknown_digest, "altered")
        .otherwise("missing")
    )
    leaf = F.coalesce("expected", "found").alias("leaf")
    findings = counted.select(leaf, problem.alias("problem")).dropna(subset="problem")
    return findings.select("leaf.*", "problem").drop("digest")
