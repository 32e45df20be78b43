"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows logarithmically with the longest chain, and the edge count never increases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least

from tallyhouse.operators.joins import lookup_join
from tallyhouse.storage.scratch import materialize, materialize_if_needed


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each connected `node` with its `root`, the smallest node in its component.

    Root nodes have no row of their own. Each iteration is materialized to truncate the lineage.
    """
    edges = df.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    edges = materialize(edges.filter("high != low").distinct(), "edges")
    while not _forms_stars(edges):
        edges = materialize(
            _small_star(materialize_if_needed(_large_star(edges), "edges")), "edges"
        )
    return edges.toDF("node", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("high").alias("low")).agg(
        F.min("low").alias("smallest")
    )
    joined = lookup_join(edges, min_neighbours, ["low"], "left", row_id=["high"])
    return joined.select("high", coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    joined = lookup_join(edges, min_neighbours, ["high"], "inner", row_id=["low"])
    return joined.selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def _forms_stars(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("edges"), bool_or("is_high").alias("is_high")
    )
    return degrees.filter("is_high AND edges > 1").isEmpty()
