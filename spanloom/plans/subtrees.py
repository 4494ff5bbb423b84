"""Count the marked nodes in every subtree of a large forest, without enumerating ancestor-descendant pairs.

This is pointer jumping in reverse. Each node propagates its count to the ancestors it visited in one iteration of
``fold_root_paths``. Counts are summed before the next iteration, so there is never more than one row per node.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanloom.functions.columns import alias_columns
from spanloom.plans.jumping import PathFoldResult, AncestorLevel, fold_root_paths


def count_subtree_marks(
    fold_result: PathFoldResult,
    marked_nodes: DataFrame,
    scope: Sequence[str],
    parent: str,
) -> DataFrame:
    """Return the marked node count (``marks``) and the ``nearest`` marked node, as struct(hops, node), per subtree.

    A subtree includes its own root, and subtrees with no marked nodes are omitted. ``parent`` names the column of
    the nodes in ``fold_result`` that holds their parent.
    """
    keys = [*scope, "node"]
    unrooted_marks = marked_nodes.join(fold_result.stuck, keys, "left_semi")
    if not fold_result.stuck_count or unrooted_marks.isEmpty():
        return _propagate_to_ancestors(marked_nodes, fold_result.levels, scope)

    tree_counts = _propagate_to_ancestors(
        marked_nodes.join(fold_result.stuck, keys, "left_anti"),
        fold_result.levels,
        scope,
    )
    parent_links = fold_result.stuck.select(*keys, F.col(parent).alias("up"))
    unrolled = fold_root_paths(
        _unroll_cycles(parent_links, fold_result.stuck_count, scope),
        scope,
        lambda ancestor_value, _: ancestor_value,
    )
    unrolled_marks = unrooted_marks.withColumn(
        "node", F.struct("node", F.lit(0).alias("lap"))
    )
    cycle_counts = (
        _propagate_to_ancestors(unrolled_marks, unrolled.levels, scope)
        .groupBy(*scope, F.col("node.node").alias("node"))
        .agg(
            *alias_columns(
                marks=F.max("marks"),
                nearest=F.min(F.struct("nearest.hops", "nearest.node.node")),
            )
        )
    )
    return tree_counts.unionByName(cycle_counts)


def _propagate_to_ancestors(
    marked_nodes: DataFrame, levels: Sequence[AncestorLevel], scope: Sequence[str]
) -> DataFrame:
    keys = [*scope, "node"]
    initial_columns = alias_columns(
        marks=F.lit(1).cast("bigint"), nearest=F.struct(F.lit(0).alias("hops"), "node")
    )
    counts = marked_nodes.select(*keys, *initial_columns)
    for level in levels:
        target_nodes = F.concat(F.array("node"), F.coalesce("stops", F.array()))
        propagated = counts.join(level.rows, keys, "left").select(
            *scope,
            "marks",
            "nearest",
            F.posexplode(target_nodes).alias("jumps", "node"),
        )
        hops = F.col("nearest.hops") + F.col("jumps") * level.stride
        counts = (
            propagated.filter(F.col("node").isNotNull())
            .groupBy(*keys)
            .agg(
                *alias_columns(
                    marks=F.sum("marks"),
                    nearest=F.min(F.struct(hops.alias("hops"), "nearest.node")),
                )
            )
        )
    return counts


def _unroll_cycles(
    parent_links: DataFrame, node_count: int, scope: Sequence[str]
) -> DataFrame:
    """Unroll each cycle into a tree by redirecting its minimum node's parent link to a second copy of the cycle.

    Every node in the cycle's component appears exactly once below each copied node. Its true distance to a cycle
    node is the shorter of its paths to that node and to that node's copy.
    """
    keys = [*scope, "node"]
    initial_state = parent_links.withColumns(
        {"parent": F.col("up"), "value": F.col("node")}
    )
    folded = fold_root_paths(initial_state, scope, F.least, min_reach=node_count).stuck
    cycle_nodes = folded.select(
        *scope, F.col("up").alias("node"), F.lit(True).alias("on_cycle")
    ).distinct()
    on_cycle = F.col("on_cycle").isNotNull()
    replicated = folded.join(cycle_nodes, keys, "left").withColumn(
        "lap", F.explode(F.sequence(F.lit(0), on_cycle.cast("int")))
    )
    parent_lap = F.col("lap") + (on_cycle & (F.col("node") == F.col("value"))).cast(
        "int"
    )
    parent_node = F.when(
        parent_lap < 2, F.struct(*alias_columns(node=F.col("parent"), lap=parent_lap))
    )
    return replicated.select(
        *scope,
        *alias_columns(node=F.struct("node", "lap"), up=parent_node, value=F.lit(0)),
    )
