"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import materialize
from tillhouse.operators.joins import lookup

_PASSES_BY_ID = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph, given its edges as two columns of bigint ids.

    Returns `node` and `component` (the id of an arbitrary member) for each node in the edge list.

    Each pass merges every node into the lowest-hashing node among itself and its neighbours. This
    shrinks any graph, including long chains, by a constant factor on average and never increases the
    edge count. A large star graph would take many such passes, so the first few rank by id instead
    of by hash, which contracts a star centred on its smallest id in a single pass.
    """
    edges = materialize(edges.toDF("a", "b"))
    merge_mappings: list[DataFrame] = []
    while not merge_mappings or not edges.isEmpty():
        merge_mappings.append(
            materialize(_find_merge_targets(edges, len(merge_mappings)))
        )
        edges = materialize(_contract_edges(edges, merge_mappings[-1]))

    labels = merge_mappings.pop()
    for mapping in reversed(merge_mappings):
        resolved_labels = labels.toDF("component", "merged_into")
        labels = lookup(mapping, resolved_labels, "component").select(
            "node", F.coalesce("merged_into", "component").alias("component")
        )
    return labels


def _find_merge_targets(edges: DataFrame, pass_index: int) -> DataFrame:
    def rank(node_col: str) -> Column:
        return (
            F.col(node_col)
            if pass_index < _PASSES_BY_ID
            else F.xxhash64(F.lit(pass_index), node_col)
        )

    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(rank("a") < rank("b"), F.col("a")).otherwise(F.col("b")).alias("target"),
    )
    return candidates.groupBy("node").agg(
        F.min_by("target", rank("target")).alias("component")
    )


def _contract_edges(edges: DataFrame, merge_targets: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = lookup(
            edges, merge_targets.toDF(endpoint, f"new_{endpoint}"), endpoint, "inner"
        )
    return (
        edges.filter(F.col("new_a") != F.col("new_b"))
        .select(
            F.least("new_a", "new_b").alias("a"),
            F.greatest("new_a", "new_b").alias("b"),
        )
        .distinct()
    )
