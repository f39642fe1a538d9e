"""Save and load a forest as the `model_features` and `model_trees` tables in one directory.

Trained models use the same layout as the deployed model, so every scoring job can load either.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from pyspark.sql.functions import posexplode

from marketvane.models.extra_trees import GrownForest
from marketvane.models.forest import MAX_NODES, Forest, Trees
from marketvane.models.split_search import unpickled
from marketvane.operators.scaling import FeatureScaler
from marketvane.runtime import run_concurrently
from marketvane.sources.output import JobOutput
from marketvane.sources.tables import SCHEMAS, read_table

FEATURE_TABLE = "model_features.parquet"
TREE_TABLE = "model_trees.parquet"


def save_forest(spark: SparkSession, forest: Forest, folder: str) -> None:
    """Save the trees, ordered feature names and scaling, overwriting any existing model."""
    tables = {
        FEATURE_TABLE: forest.scaling.to_arrow(),
        TREE_TABLE: _forest_to_arrow(forest),
    }
    dfs = {
        name: spark.createDataFrame(table).coalesce(1) for name, table in tables.items()
    }
    JobOutput(spark, folder).write(dfs)


def save_distributed_forest(
    spark: SparkSession, grown: GrownForest, folder: str
) -> None:
    """Save a forest like `save_forest`, but write the trees directly from the executors."""
    settings = grown.settings

    def to_tree_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for subforest in (
            unpickled(payload) for batch in batches for payload in batch["grove"]
        ):
            forest = Forest(subforest.scaling, settings.cut_back(subforest))
            yield from _forest_to_arrow(forest, subforest.first).to_batches()

    features_df = spark.createDataFrame(grown.scaling.to_arrow()).coalesce(1)
    trees_df = grown.groves.mapInArrow(to_tree_batches, SCHEMAS["model_trees"])
    JobOutput(spark, folder).write({FEATURE_TABLE: features_df, TREE_TABLE: trees_df})


def load_forest(spark: SparkSession, folder: str) -> Forest:
    """Load a saved forest, raising if it is empty or too large to send to every executor."""
    nodes_df = read_table(spark, folder, "model_trees").select(
        "tree_id", posexplode("nodes")
    )
    features, nodes = run_concurrently(
        spark,
        read_table(spark, folder, "model_features").toArrow,
        nodes_df.select("tree_id", "pos", "col.*").limit(MAX_NODES + 1).toArrow,
    )
    if not 0 < len(nodes) <= MAX_NODES:
        raise ValueError(f"The model in {folder} must have 1 to {MAX_NODES} nodes")
    features = features.sort_by("feature_pos")
    names = tuple(features["feature"].to_pylist())
    scaler = FeatureScaler(
        names, features["center"].to_numpy(), features["spread"].to_numpy()
    )
    sorted_nodes = nodes.sort_by([("tree_id", "ascending"), ("pos", "ascending")])
    return Forest(scaler, _trees_from_arrow(sorted_nodes, names))


def load_feature_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a saved model's feature names in input order."""
    features_df = read_table(spark, folder, "model_features").select(
        "feature_pos", "feature"
    )
    return [name for _, name in sorted(features_df.collect())]


def _forest_to_arrow(forest: Forest, first_tree_id: int = 0) -> pa.Table:
    trees = forest.trees.compacted()
    node_idx = np.arange(len(trees.feature))
    is_leaf = trees.children[:, 0] == node_idx
    root_idx = trees.roots[np.searchsorted(trees.roots, node_idx, side="right") - 1]
    left, right = (trees.children - root_idx[:, None]).astype(np.int32).T
    fields = {
        "feature": pa.array(forest.names).take(pa.array(trees.feature, mask=is_leaf)),
        "threshold": pa.array(trees.threshold, mask=is_leaf),
        "left_child": pa.array(left, mask=is_leaf),
        "right_child": pa.array(right, mask=is_leaf),
        "probability": pa.array(trees.probability, mask=~is_leaf),
    }
    nodes = pa.StructArray.from_arrays(fields.values(), list(fields))
    node_lists = pa.ListArray.from_arrays([*trees.roots, len(node_idx)], nodes)
    return pa.table(
        {"tree_id": first_tree_id + np.arange(len(node_lists)), "nodes": node_lists}
    )


def _trees_from_arrow(nodes: pa.Table, names: tuple[str, ...]) -> Trees:
    node_idx = np.arange(len(nodes))
    root_idx = node_idx - nodes["pos"].to_numpy()
    child_offsets = [
        pc.coalesce(nodes[col], nodes["pos"]) for col in ("left_child", "right_child")
    ]
    feature_idx = pc.index_in(nodes["feature"], pa.array(names))
    if feature_idx.null_count != nodes["feature"].null_count:
        raise ValueError("The model's trees use features that its feature list lacks")
    return Trees(
        roots=np.unique(root_idx),
        feature=feature_idx.fill_null(0).to_numpy(),
        threshold=nodes["threshold"].fill_null(0.0).to_numpy(),
        children=np.column_stack(
            [root_idx + offsets.to_numpy() for offsets in child_offsets]
        ),
        probability=nodes["probability"].fill_null(0.0).to_numpy(),
    )
