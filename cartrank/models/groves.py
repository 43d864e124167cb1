"""Read and write forests in Spark ML's model format, with one batch of trees per saved model.

Spark ML loads all of a model's nodes onto the driver, so large forests are split across several models.
"""

from __future__ import annotations

import json
import time
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartrank.functions.frames import create_small_df
from cartrank.sources import files
from cartrank.sources.scratch import create_scratch_folder

# Map a saved Spark ML model to the Forest node schema. The directory name holds the batch's first tree ID.
_NODE_COLUMNS = (
    "treeID + cast(regexp_extract(_metadata.file_path, 'from-tree-([0-9]+)/data/[^/]+$') AS int) AS tree",
    "nodeData.id AS node",
    "cast(greatest(nodeData.split.featureIndex, 0) AS smallint) AS feature",
    "coalesce(get(nodeData.split.leftCategoriesOrThreshold, 0), "
    "try_divide(nodeData.impurityStats[1], nodeData.impurityStats[0] + nodeData.impurityStats[1]), 0) AS value",
    "if(nodeData.leftChild < 0, nodeData.id, nodeData.leftChild) AS left",
    "if(nodeData.leftChild < 0, nodeData.id, nodeData.rightChild) AS right",
    "greatest(nodeData.gain, 0) * (nodeData.impurityStats[0] + nodeData.impurityStats[1]) AS decrease",
)
_SAVED_NODE = """struct(
    node AS id,
    double(weight_1 > weight_0) AS prediction,
    coalesce(try_divide(2 * weight_0 * weight_1, pow(weight_0 + weight_1, 2)), 0) AS impurity,
    array(weight_0, weight_1) AS impurityStats,
    draws AS rawCount,
    if(left = node, -1, decrease / (weight_0 + weight_1)) AS gain,
    if(left = node, -1, left) AS leftChild,
    if(left = node, -1, right) AS rightChild,
    struct(
        if(left = node, -1, feature) AS featureIndex,
        if(left = node, array(), array(value)) AS leftCategoriesOrThreshold,
        -1 AS numCategories
    ) AS split
) AS nodeData"""


def save_tree_batch(nodes: DataFrame, tree_ids: range, num_features: int) -> str:
    """Save a range of trees as a Spark ML model and return its path.

    ``nodes`` must also include the ``draws``, ``weight_0`` and ``weight_1`` columns.
    """
    spark = nodes.sparkSession
    path = files.join(
        create_scratch_folder(spark, "grove"), f"from-tree-{tree_ids.start}"
    )

    def build_metadata(
        model_type: str, uid: str, params: dict, **extra_fields: int
    ) -> str:
        model_info = {
            "class": f"org.apache.spark.ml.classification.{model_type}ClassificationModel",
            "uid": uid,
        }
        save_info = {
            "timestamp": int(1000 * time.time()),
            "sparkVersion": spark.version,
        }
        param_maps = {"paramMap": {"impurity": "gini", **params}, "defaultParamMap": {}}
        return json.dumps({**model_info, **save_info, **param_maps, **extra_fields})

    batch_nodes = nodes.filter(col("tree").between(tree_ids[0], tree_ids[-1]))
    batch_nodes.selectExpr(
        f"tree - {tree_ids.start} AS treeID", _SAVED_NODE
    ).write.parquet(files.join(path, "data"))
    metadata_rows = (
        (index, build_metadata("DecisionTree", f"tree_{tree_id}", {}), 1.0)
        for index, tree_id in enumerate(tree_ids)
    )
    tree_metadata_df = create_small_df(
        spark, metadata_rows, "treeID int, metadata string, weights double"
    )
    tree_metadata_df.coalesce(1).write.parquet(files.join(path, "treesMetadata"))
    forest_params = {"numTrees": len(tree_ids)}
    forest_metadata = build_metadata(
        "RandomForest",
        f"grove_{tree_ids.start}",
        forest_params,
        numFeatures=num_features,
        numClasses=2,
        **forest_params,
    )
    files.write_text(spark, files.join(path, "metadata", "part-00000"), forest_metadata)
    return path


def read_tree_batches(spark: SparkSession, batch_paths: Sequence[str]) -> DataFrame:
    """Read saved tree batches into a single node table."""
    try:
        return spark.read.parquet(
            *(files.join(path, "data") for path in batch_paths)
        ).selectExpr(*_NODE_COLUMNS)
    except AnalysisException as error:
        raise RuntimeError(
            f"Spark {spark.version} saves forests in an unknown layout"
        ) from error
