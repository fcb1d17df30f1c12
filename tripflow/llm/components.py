"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, least

from tripflow.llm.tables import stored


def find_component_roots(input_edges: DataFrame) -> DataFrame:
    """Map each non-root node to its ``root``, the smallest node in its connected component.

    ``input_edges`` (node, other) are undirected. The iteration count is uncapped and grows logarithmically with
    component size. Adjacency lists are never collected: each node's minimum neighbour is aggregated, materialised
    and joined back, so a high-degree node can be split across tasks.
    """
    ordered = input_edges.select(
        greatest("node", "other").alias("high"), least("node", "other").alias("low")
    )
    edges = stored(ordered.filter(col("high") != col("low")).distinct(), "edges")
    while True:
        nodes = stored(_aggregate_neighbourhoods(edges), "neighbourhoods")
        if nodes.filter((col("least") < col("node")) & (col("degree") > 1)).isEmpty():
            return edges.select(col("high").alias("node"), col("low").alias("root"))
        edges = stored(_small_star(stored(_large_star(edges, nodes), "edges")), "edges")


def _aggregate_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Return each node's degree and the smallest node in its neighbourhood, including itself."""
    endpoints = edges.select(explode(array("high", "low")).alias("node"), "low")
    return endpoints.groupBy("node").agg(
        F.min("low").alias("least"), count("*").alias("degree")
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    return (
        edges.join(nodes, col("low") == col("node"))
        .select("high", col("least").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = stored(
        edges.groupBy("high").agg(F.min("low").alias("least")), "least-neighbours"
    )
    rewired_edges = (
        edges.join(min_neighbours, "high")
        .filter(col("low") != col("least"))
        .select("low", "least")
    )
    return min_neighbours.union(rewired_edges).toDF("high", "low").distinct()
