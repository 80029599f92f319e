"""Connected components, by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
The edge count never grows, and a chain of n nodes converges in about log n iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    nullif,
    stack,
)

from subtrail.operators.joins import salted_join
from subtrail.settings import get_rows_per_salt
from subtrail.sources.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each connected ``node`` to ``root``, the minimum node of its component.

    ``edge_list`` has two node columns. Root nodes have no row of their own in the result.
    """
    src, dst = edge_list.columns
    oriented = edge_list.select(greatest(src, dst), least(src, dst)).toDF(
        "node", "peer"
    )
    edges = materialize(oriented.filter(col("node") != col("peer")).distinct(), "links")
    while True:
        converged, edge_count = _check_convergence(edges)
        if converged:
            return edges.withColumnRenamed("peer", "root")
        use_salting = edge_count > get_rows_per_salt(edge_list.sparkSession)
        edges = materialize(
            _small_star(_large_star(edges, use_salting), use_salting), "links"
        )


def _large_star(edges: DataFrame, use_salting: bool) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node of its neighbourhood."""
    reversed_edges = edges.select("peer", "node").toDF("node", "peer")
    joined = _with_min_neighbour(reversed_edges, edges, use_salting)
    return joined.select("peer", coalesce("least", "node")).toDF("node", "peer")


def _small_star(edges: DataFrame, use_salting: bool) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    source_node = coalesce(nullif("peer", "least"), "node")
    joined = _with_min_neighbour(edges, edges, use_salting)
    return joined.select(source_node, "least").toDF("node", "peer").distinct()


def _with_min_neighbour(
    df: DataFrame, edges: DataFrame, use_salting: bool
) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(F.min("peer").alias("least"))
    if use_salting:
        return salted_join(df, min_neighbours, ["node"], "left", spread=col("peer"))
    return df.join(min_neighbours, "node", "left")


def _check_convergence(edges: DataFrame) -> tuple[bool, int]:
    """Return whether every node is a root or connected only to one root, and the edge count."""
    endpoints = edges.select(
        stack(lit(2), "node", lit(1), "peer", lit(0)).alias("node", "is_greater")
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("is_greater").alias("down"), count("*").alias("links")
    )
    unconverged_count, edge_count = degrees.agg(
        count_if((col("down") > 0) & (col("links") > 1)), F.sum("down")
    ).first()
    return unconverged_count == 0, edge_count or 0
