"""Truncate a random forest to a lower maximum depth without retraining.

Trees grow level by level, and the maximum depth is only a stopping criterion. Given the same data,
seed and number of trees, the top levels of a deep forest therefore match the shallower forest. The
exception is when one of those levels exceeds MLlib's ``maxMemoryInMB`` (about 5,000 nodes for two
classes), in which case a separate fit would sample different features.
"""

from collections.abc import Mapping

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logvigil.sources.scratch import resolve_output_folder
from logvigil.sources.tables import constant_table


def truncate_forest(
    spark: SparkSession, forest: RandomForestClassificationModel, depth: int
) -> RandomForestClassificationModel:
    """Truncate ``forest`` to ``depth``. MLlib only exposes and accepts nodes via saved models."""
    if depth >= forest.getMaxDepth():
        return forest
    src_dir = resolve_output_folder(spark)
    dst_dir = resolve_output_folder(spark)
    forest.save(src_dir)
    nodes_df = spark.read.parquet(f"{src_dir}/data")
    trees: dict[int, dict[int, dict]] = {}
    for tree_no, node in nodes_df.collect():
        trees.setdefault(tree_no, {})[node.id] = node.asDict(recursive=True)
    nodes = [
        (i, node)
        for i, tree in trees.items()
        for node in _truncate_subtree(tree, 0, 0, depth)
    ]
    constant_table(spark, nodes, nodes_df.schema.toDDL()).write.parquet(
        f"{dst_dir}/data"
    )
    _with_max_depth(spark.read.text(f"{src_dir}/metadata"), depth).write.text(
        f"{dst_dir}/metadata"
    )
    tree_metadata_df = spark.read.parquet(f"{src_dir}/treesMetadata")
    _with_max_depth(tree_metadata_df, depth).write.parquet(f"{dst_dir}/treesMetadata")
    return RandomForestClassificationModel.load(dst_dir)


def _with_max_depth(metadata_df: DataFrame, depth: int) -> DataFrame:
    """Set ``maxDepth`` in saved model metadata, stored as JSON in the only string column."""
    (json_col,) = (
        name for name, data_type in metadata_df.dtypes if data_type == "string"
    )
    updated_json = F.regexp_replace(json_col, r'"maxDepth":\d+', f'"maxDepth":{depth}')
    return metadata_df.withColumn(json_col, updated_json)


def _truncate_subtree(
    tree: Mapping[int, dict], old_id: int, new_id: int, depth: int
) -> list[dict]:
    """Return a subtree truncated to ``depth``, with its nodes renumbered in preorder.

    Sibling leaves that predict the same class are merged, matching MLlib's post-training pruning.
    """
    node = tree[old_id] | {"id": new_id}
    if depth and node["leftChild"] >= 0:
        left = _truncate_subtree(tree, node["leftChild"], new_id + 1, depth - 1)
        right = _truncate_subtree(
            tree, node["rightChild"], new_id + 1 + len(left), depth - 1
        )
        if len(left + right) > 2 or left[0]["prediction"] != right[0]["prediction"]:
            children = {"leftChild": left[0]["id"], "rightChild": right[0]["id"]}
            return [node | children, *left, *right]
    return [node | {"leftChild": -1, "rightChild": -1}]
