"""Resolve chains and connected components with a logarithmic number of iterative joins.

Each iteration is checkpointed to the caller's workspace to truncate lineage and survive executor loss.
High-degree nodes only go through partial aggregates and joins against unique keys, where
adaptive query execution (AQE) can split skewed partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col

from rowtide.frames import lookup_join
from rowtide.storage.scratch import IterationCheckpointer, Workspace


def resolve_chains(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Follow ``node -> next`` edges, at most one per node, to each chain's terminal node.

    Returns ``node``, ``next``, ``last`` and ``hops``; the last two are null if the chain enters
    a cycle. Uses pointer jumping, which doubles the distance covered in each iteration.
    """
    checkpointer = IterationCheckpointer(workspace)
    paths = checkpointer.save(
        edges.selectExpr(
            "node", "next", "next AS last", "1L AS hops", "false AS has_ended"
        )
    )
    unresolved_count = paths.count()
    while unresolved_count:
        successors = paths.selectExpr(
            "struct(last, hops, has_ended) AS ahead", "node AS last"
        )
        extended_paths = lookup_join(
            paths.filter("NOT has_ended"), successors, ["last"]
        ).selectExpr(
            "node",
            "next",
            "coalesce(ahead.last, last) AS last",
            "hops + coalesce(ahead.hops, 0) AS hops",
            "coalesce(ahead.has_ended, true) AS has_ended",
        )
        paths = checkpointer.save(paths.filter("has_ended").unionByName(extended_paths))
        remaining_count = paths.filter("NOT has_ended").count()
        # Each iteration resolves the shortest remaining acyclic chain, so no progress means only cycles remain.
        if remaining_count == unresolved_count:
            break
        unresolved_count = remaining_count
    return paths.selectExpr(
        "node",
        "next",
        "IF(has_ended, last, NULL) AS last",
        "IF(has_ended, hops, NULL) AS hops",
    )


def find_connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each node to the smallest node in its component, given edges with ``high > low``.

    Returns ``node`` and ``least``, excluding the smallest nodes themselves. Uses the alternating
    large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), which never increase the edge count.
    """
    checkpointer = IterationCheckpointer(workspace)
    edges = checkpointer.save(
        edges.selectExpr("high", "low", "true AS moved").distinct()
    )
    while not edges.filter("moved").isEmpty():
        edges = checkpointer.save(_small_star(_large_star(edges)))
    return edges.selectExpr("high AS node", "low AS least")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    parents = edges.groupBy(col("high").alias("low")).agg(F.min("low").alias("parent"))
    return lookup_join(edges, parents, ["low"]).selectExpr(
        "high", "coalesce(parent, low) AS low", "parent IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    parents = edges.groupBy("high").agg(F.min("low").alias("parent"))
    relinked_edges = lookup_join(edges, parents, ["high"]).selectExpr(
        "IF(low = parent, high, low) AS high",
        "parent AS low",
        "moved OR low > parent AS moved",
    )
    return relinked_edges.groupBy("high", "low").agg(bool_or("moved").alias("moved"))
