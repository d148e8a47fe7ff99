"""Connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of steps is
logarithmic in the component size. Skew stays manageable because a high-degree node is only used as
the key of a partially aggregated minimum or of a join that Spark can split.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthline.sources.workspace import stage


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component.

    `edge_list` must have two columns of non-null node IDs. Edges are undirected and may include
    duplicates and self-loops. Root nodes have no row of their own in the output.
    """
    src, dst = edge_list.columns
    edges = edge_list.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    while True:
        edges = stage(
            edges.filter(F.col("node") != F.col("root")).distinct(), "links"
        ).rows
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    joined = edges.join(stage(min_neighbours, "lowest-neighbours").rows, "root", "left")
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    min_neighbours = stage(min_neighbours, "lowest-neighbours").rows
    return (
        edges.join(min_neighbours, "node")
        .select("root", "lowest")
        .union(min_neighbours)
        .toDF("node", "root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_upper", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_upper").alias("is_upper"), F.count("*").alias("n")
    )
    return degrees.filter((F.col("is_upper") == 1) & (F.col("n") > 1)).count() == 0
