"""Distributed connected components using hooking and pointer jumping (Liu and Tarjan, 2019)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    greatest,
    least,
    when,
)

from widescore.operators.skew import MIN_SLICE_ROWS, salted_join
from widescore.runtime import MAX_BROADCAST_ROWS, checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(id, component_id)`` for every node except the smallest in each component.

    ``edges`` must have two integer columns. Each iteration makes every node's smallest neighbour its parent, halves
    the paths between parents and redirects all other edges to the parents. The edge count never grows, and even a
    long chain converges in a logarithmic number of iterations.
    """
    edges = checkpoint(_orient_edges(edges, *edges.columns).distinct())
    n_edges = edges.count()
    while True:
        is_parent_edge = col("low") == col("parent")
        updated_edges = _with_parents(edges, n_edges).select(
            when(is_parent_edge, col("high")).otherwise(col("parent")).alias("one"),
            coalesce("above_low", "low").alias("other"),
            (~is_parent_edge | col("above_low").isNotNull()).alias("moved"),
        )
        edges = checkpoint(_orient_edges(updated_edges, "one", "other", "moved"))
        if not edges.agg(bool_or("moved")).first()[0]:
            return edges.select(
                col("high").alias("id"), col("low").alias("component_id")
            ).distinct()


def _with_parents(edges: DataFrame, n_edges: int) -> DataFrame:
    """Add the parent of ``high`` as ``parent`` and the parent of ``low``, if any, as ``above_low``.

    Large graphs use salted joins to handle skew from high-degree nodes.
    """
    parents = edges.groupBy("high").agg(F.min("low").alias("parent"))
    if n_edges <= MAX_BROADCAST_ROWS:
        parents = broadcast(parents)
        return edges.join(parents.toDF("low", "above_low"), "low", "left").join(
            parents, "high"
        )
    edges = checkpoint(edges.select("high", "low").distinct())
    parents = checkpoint(parents)
    with_low_parent = checkpoint(
        salted_join(
            edges,
            parents.toDF("low", "above_low"),
            ["low"],
            n_edges,
            "left",
            MIN_SLICE_ROWS,
        )
    )
    return salted_join(
        with_low_parent, parents, ["high"], n_edges, "inner", MIN_SLICE_ROWS
    )


def _orient_edges(
    edges: DataFrame, src_col: str, dst_col: str, *extra_cols: str
) -> DataFrame:
    endpoints = greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias(
        "low"
    )
    return edges.filter(col(src_col) != col(dst_col)).select(*endpoints, *extra_cols)
