"""Connected components of a graph given as an edge list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from stumpline.sources.scratch import Scratch, materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by one of the component's nodes.

    ``edge_list`` has two columns of the same type. At each level every node merges into the neighbour
    with the smallest hash, which removes a constant fraction of the nodes on average, so even a long
    chain takes a logarithmic number of levels (randomised contraction; Bögeholz, Brand and Todor,
    2020). Only joins and min aggregates are used, so adjacency lists are never collected.
    """
    with Scratch(edge_list.sparkSession) as scratch:
        edges = scratch.save(_simplify_edges(edge_list.toDF("a", "b")), "edges-0")
        levels: list[DataFrame] = []
        while not edges.isEmpty():
            level = len(levels) + 1
            levels.append(
                scratch.save(_select_leaders(edges, seed=level), f"leaders-{level}")
            )
            edges = scratch.save(
                _contract_edges(edges, levels[-1]), f"edges-{level % 2}"
            )

        labels = edges.toDF("node", "component")
        for leaders in reversed(levels):
            joined = leaders.join(
                labels.withColumnRenamed("node", "leader"), "leader", "left"
            )
            labels = joined.select(
                "node", coalesce("component", "leader").alias("component")
            )
        return materialize(labels, "components")


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and deduplicate undirected edges."""
    non_loops = edges.filter(col("a") != col("b"))
    return non_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(node: str) -> Column:
        return struct(xxhash64(lit(seed), node).alias("lot"), col(node).alias("leader"))

    neighbours = edges.toDF("node", "other").unionByName(edges.toDF("other", "node"))
    return neighbours.groupBy("node").agg(
        F.min(least(sort_key("node"), sort_key("other")))["leader"].alias("leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    joined = edges.join(leaders.toDF("a", "leader_a"), "a").join(
        leaders.toDF("b", "leader_b"), "b"
    )
    return _simplify_edges(joined.select("leader_a", "leader_b").toDF("a", "b"))
