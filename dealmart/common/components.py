"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step aggregates a
minimum per node and joins it back, so a node's neighbours are never collected in a single task,
the edge count never grows, and long chains converge in a few iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from dealmart.common import frames, joins
from dealmart.common.scratch import iterate_until_converged


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    joined_df = joins.join_lookup(edges, min_neighbours_df, "low", spread_by="high")
    return joined_df.selectExpr("high", "coalesce(lowest, low) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    joined_df = joins.join_lookup(
        edges, _get_min_neighbours(edges), "high", spread_by="low"
    )
    new_edges_df = joined_df.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    )
    return new_edges_df.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints_df = frames.stack(
        edges.selectExpr("high AS node", "true AS is_high"),
        edges.selectExpr("low AS node"),
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        expr("any(is_high) AND count(*) > 1 AS is_unsettled")
    )
    return nodes_df.filter("is_unsettled").isEmpty()


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Return (node, component) rows for an edge list, using the minimum node as the component id.

    The minimum nodes themselves are omitted. Edges with a null endpoint are ignored.
    """
    src_col, dst_col = pairs_df.columns
    oriented_df = pairs_df.filter(f"{src_col} != {dst_col}").selectExpr(
        f"greatest({src_col}, {dst_col}) AS high", f"least({src_col}, {dst_col}) AS low"
    )
    star_forest_df = iterate_until_converged(
        oriented_df.distinct(),
        lambda edges, checkpoint: _small_star(checkpoint(_large_star(edges))),
        _is_star_forest,
    )
    return star_forest_df.toDF("node", "component")
