"""Connected components using the alternating large-star/small-star algorithm of Kiveris et al.

The number of iterations is logarithmic in the component size, even for long chains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorward.operators.lookup import lookup
from doorward.session import pin


def component_roots(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` to the ``root`` (smallest node) of its component. Roots have no row of their own."""
    current_edges = pin(
        edges.filter(F.col(src_col) != F.col(dst_col))
        .select(
            F.greatest(src_col, dst_col).alias("node"),
            F.least(src_col, dst_col).alias("root"),
        )
        .distinct()
    )
    while not (
        unresolved_nodes := pin(_find_unresolved_nodes(current_edges))
    ).isEmpty():
        current_edges = pin(_small_star(_large_star(current_edges, unresolved_nodes)))
    return current_edges


def _find_unresolved_nodes(edges: DataFrame) -> DataFrame:
    """Return the nodes that point to a root and also appear in another edge, with their ``smallest`` root."""
    endpoints = edges.withColumn("end", F.explode(F.array("node", "root")))
    return (
        endpoints.groupBy("end")
        .agg(F.min("root").alias("smallest"), F.count("*").alias("links"))
        .filter((F.col("smallest") < F.col("end")) & (F.col("links") > 1))
        .select(F.col("end").alias("root"), "smallest")
    )


def _large_star(edges: DataFrame, unresolved_nodes: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour. Safe for high-degree nodes."""
    joined_df = lookup(edges, unresolved_nodes, ["root"], "left")
    return joined_df.select(
        "node", F.coalesce("smallest", "root").alias("root")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to its smallest neighbour."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    new_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        edges.join(min_roots, "node")
        .select(new_node.alias("node"), F.col("smallest").alias("root"))
        .distinct()
    )
