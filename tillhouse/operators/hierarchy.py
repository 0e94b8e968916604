"""Traversal of parent-child hierarchies of arbitrary depth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import materialize
from tillhouse.operators.joins import lookup


def find_ancestor_paths(nodes: DataFrame, id_col: str, parent_id_col: str) -> DataFrame:
    """Traverse each node's ancestors until reaching a root, a missing parent or a cycle.

    Returns `id_col`, `path` and `outcome`. The path lists each visited node once, from the node
    itself upwards, as a struct of all columns except `parent_id_col`. The outcome is "rooted",
    "missing_parent" or "loop".

    Uses pointer jumping: each pass extends a path with the entire path of the next ancestor, so a
    tree of depth d takes about log2(d) joins.
    """
    paths = nodes.select(
        id_col,
        F.array(F.struct(*nodes.drop(parent_id_col).columns)).alias("path"),
        F.col(parent_id_col).alias("next_id"),
        F.when(F.isnull(parent_id_col), "rooted").alias("outcome"),
    )
    while not paths.filter(F.isnull("outcome")).isEmpty():
        paths = materialize(_double_paths(paths, id_col))
    return paths.drop("next_id")


def _double_paths(paths: DataFrame, id_col: str) -> DataFrame:
    ancestor_paths = paths.select(
        F.col(id_col).alias("next_id"),
        F.struct("path", "next_id", "outcome").alias("rest"),
    )
    extended_path = F.coalesce(F.concat("path", "rest.path"), "path")
    # After revisiting a node, a path only repeats the cycle, so its distinct nodes form a prefix.
    num_distinct_nodes = F.size(F.array_distinct(extended_path[id_col]))
    outcome = (
        F.when(F.isnotnull("outcome"), F.col("outcome"))
        .when(F.isnull("rest"), "missing_parent")
        .when(num_distinct_nodes < F.size(extended_path), "loop")
        .otherwise(F.col("rest.outcome"))
    )
    return lookup(paths, ancestor_paths, "next_id").select(
        id_col,
        F.slice(extended_path, 1, num_distinct_nodes).alias("path"),
        F.when(outcome.isNull(), F.col("rest.next_id")).alias("next_id"),
        outcome.alias("outcome"),
    )
