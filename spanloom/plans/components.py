"""Connected components by iterative graph contraction."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanloom.plans.joins import fits_broadcast, lookup_join
from spanloom.plans.jumping import fold_root_paths
from spanloom.plans.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each connected ``node`` with its ``component``'s minimum node ID, given undirected edges (``a``, ``b``).

    Each iteration links every node to its smallest neighbour and contracts the resulting trees to their roots. Two
    iterations at least halve a component, so both chains and hubs converge in a logarithmic number of iterations.
    """
    edges = materialize(_normalize_edges(edges))
    labels = None
    while labels is None or not edges.isEmpty():
        roots = _find_roots(edges)
        relabel = partial(_relabel, roots, fits_broadcast(roots))
        labels = (
            roots if labels is None else relabel(labels, "component", spread_by="node")
        )
        hashed_edges = edges.withColumn("edge", F.xxhash64("a", "b"))
        edges = materialize(
            _normalize_edges(
                relabel(
                    relabel(hashed_edges, "a", spread_by="edge"), "b", spread_by="edge"
                )
            )
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    return ordered.filter(F.col("a") != F.col("b")).distinct()


def _find_roots(edges: DataFrame) -> DataFrame:
    endpoints = edges.selectExpr("stack(2, a, b, b, NULL) AS (node, lower)")
    parent_links = (
        endpoints.groupBy("node")
        .agg(F.min("lower").alias("up"))
        .withColumn("value", F.col("node"))
    )
    trees = fold_root_paths(
        parent_links, scope=[], combine=lambda ancestor_value, _: ancestor_value
    )
    return trees.rooted.select("node", F.col("value").alias("component"))


def _relabel(
    roots: DataFrame, fits: bool, rows: DataFrame, name: str, spread_by: str
) -> DataFrame:
    root_lookup = roots.select(
        F.col("node").alias(name), F.col("component").alias("_root")
    )
    joined = lookup_join(rows, root_lookup, [name], "left", [spread_by], fits)
    return joined.withColumn(name, F.coalesce("_root", name)).drop("_root")
