"""Pointer jumping: traverse parent links of any depth in a logarithmic number of joins.

Every node holds a pointer to an ancestor and an aggregate value for the path between them. Each iteration
adopts that ancestor's pointer and merges in its value, which multiplies the distance covered. Nodes that have
resolved their root leave the active set, so later iterations only process deeper nodes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanloom.functions.columns import alias_columns
from spanloom.plans.joins import (
    fits_broadcast,
    is_broadcast_size,
    estimate_row_bytes,
    salted_join,
)
from spanloom.plans.scratch import materialize

# A broadcast can be reused across joins, so each iteration runs several jumps once few nodes remain.
JUMPS_PER_BROADCAST = 7

Combine = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class AncestorLevel:
    """The ancestors visited in one iteration: ``stops[i]`` is ``(i + 1) * stride`` hops above ``node``."""

    stride: int
    rows: DataFrame


@dataclass(frozen=True)
class PathFoldResult:
    """The result of ``fold_root_paths``. ``stuck`` holds nodes in or below a cycle, which have no path to a root."""

    rooted: DataFrame
    stuck: DataFrame
    stuck_count: int
    levels: Sequence[AncestorLevel]


def fold_root_paths(
    nodes: DataFrame, scope: Sequence[str], combine: Combine, min_reach: int = 0
) -> PathFoldResult:
    """Fold ``value`` along the path from each node's root down to the node.

    ``nodes`` must have the ``scope`` columns, ``node`` (unique per scope), ``up`` (an existing node in the same
    scope, or null for a root) and a non-null ``value``. Other columns are preserved. ``combine(ancestor_value, value)``
    must be associative. Nodes with no path to a root keep jumping until they have covered ``min_reach`` hops.
    """
    columns = nodes.columns
    jump_columns = _columns_after_jump(columns, combine)
    state = materialize(nodes)
    rooted_parts, levels = [], []
    stride, rooted_bytes = 1, 0
    while True:
        state = state.select(*columns)
        resolved_count, active_count, resolved_bytes, active_bytes = _measure_progress(
            state
        )
        rooted_parts.append(state.filter(F.col("up").isNull()))
        rooted_bytes += resolved_bytes
        rooted = reduce(DataFrame.unionByName, rooted_parts)
        active = state.filter(F.col("up").isNotNull())
        # Depths are contiguous, so if no node reached a root in this iteration, none will in later ones.
        if active_count == 0 or (resolved_count == 0 and stride >= min_reach):
            return PathFoldResult(rooted, active, active_count, levels)

        keys = [*scope, "up"]
        targets = rooted.unionByName(active).selectExpr(
            *scope, "node AS up", "up AS _next", "value AS _upper"
        )
        can_broadcast = is_broadcast_size(rooted_bytes + active_bytes)
        if not can_broadcast and is_broadcast_size(active_bytes):
            targets = materialize(
                targets.join(F.broadcast(active.select(*keys)), keys, "left_semi")
            )
            can_broadcast = fits_broadcast(targets)
        next_state = active.withColumn("stops", F.array())
        if can_broadcast:
            jumps = JUMPS_PER_BROADCAST
            broadcast_targets = F.broadcast(targets)
            for _ in range(jumps):
                next_state = next_state.join(broadcast_targets, keys, "left").select(
                    *jump_columns
                )
        else:
            jumps = 1
            next_state = salted_join(
                next_state, targets, keys, "inner", spread_by=["node"]
            ).select(*jump_columns)
        state = materialize(next_state)
        levels.append(AncestorLevel(stride, state.select(*scope, "node", "stops")))
        stride *= jumps + 1


def fold_root_paths_in_array(
    parents: Column, values: Column, combine: Combine
) -> Column:
    """Array version of ``fold_root_paths`` for a small forest. ``parents`` holds parent indexes, null for roots.

    Returns a ``struct(up, value)`` per node. ``up`` is null unless the node is in or below a cycle.
    """

    def jump(nodes: Column, _: Column) -> Column:
        def advance(node: Column) -> Column:
            target = F.get(nodes, node["up"])
            updated = F.struct(
                target["up"].alias("up"),
                combine(target["value"], node["value"]).alias("value"),
            )
            return F.when(node["up"].isNull(), node).otherwise(updated)

        return F.transform(nodes, advance)

    initial_state = F.zip_with(
        parents,
        values,
        lambda parent, value: F.struct(parent.alias("up"), value.alias("value")),
    )
    iterations = F.ceil(F.log2(F.array_size(parents))).cast("int")
    return F.aggregate(F.array_repeat(F.lit(0), iterations), initial_state, jump)


def _columns_after_jump(columns: Sequence[str], combine: Combine) -> list[Column]:
    value = F.when(F.col("up").isNull(), F.col("value")).otherwise(
        combine(F.col("_upper"), F.col("value"))
    )
    updated_columns = alias_columns(
        value=value, stops=F.concat("stops", F.array("up")), up=F.col("_next")
    )
    return [
        *(F.col(name) for name in columns if name not in ("up", "value")),
        *updated_columns,
    ]


def _measure_progress(state: DataFrame) -> tuple[int, int, int, int]:
    is_resolved = F.col("up").isNull()
    size = estimate_row_bytes(state)
    totals = state.agg(
        F.count_if(is_resolved),
        F.count_if(~is_resolved),
        F.sum(F.when(is_resolved, size)),
        F.sum(F.when(~is_resolved, size)),
    )
    return tuple(total or 0 for total in totals.first())
