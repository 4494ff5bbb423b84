"""Running aggregates and ranks for keys that are too large for one window partition.

Each key's rows are split into chunks that follow the sort order, such as one chunk per minute. Each chunk is
scanned by its own task and combined with the aggregate of the preceding chunks. Only one summary row per chunk
passes through a per-key window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spanloom.functions.columns import ColumnOrName
from spanloom.functions.times import floor_div
from spanloom.plans.joins import HotKeys, null_safe_join
from spanloom.plans.scratch import materialize

# Up to this rank, Spark applies the per-group limit before the shuffle.
MAP_SIDE_RANK_LIMIT = 1_000

ROWS_PER_PIECE = 50_000

_CHUNK = "_chunk"
_CARRY = "_carry"
_RANGE = "_range"


@dataclass(frozen=True)
class ChunkedOrder:
    """A per-key sort order split into chunks. ``chunk`` must be non-decreasing in that order.

    When most keys are small, ``large`` selects the keys to chunk and the rest use one window partition each.
    If ``chunk`` is None, no keys are chunked.
    """

    keys: Sequence[str]
    order: Sequence[ColumnOrName]
    chunk: Column | None
    large: Column | None = None

    def sum_before(self, rows: DataFrame, value: Column, name: str) -> DataFrame:
        """Add column ``name`` with the sum of ``value`` over the key's preceding rows, or 0 for the first row."""
        return self._scan(
            rows, value, name, F.sum, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b)
        )

    def max_before(self, rows: DataFrame, value: Column, name: str) -> DataFrame:
        """Add column ``name`` with the maximum ``value`` over the key's preceding rows, or null if there is none."""
        return self._scan(rows, value, name, F.max, F.greatest)

    def _scan(
        self,
        rows: DataFrame,
        value: Column,
        name: str,
        agg_func: Callable[[ColumnOrName], Column],
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        if self.chunk is None:
            scanned = rows.withColumn(
                name,
                agg_func(value).over(_preceding_rows_window(self.keys, self.order)),
            )
            return scanned.withColumn(name, combine(F.col(name), F.lit(None)))
        chunk_keys = [*self.keys, _CHUNK]
        is_large = F.lit(True) if self.large is None else self.large
        chunked = rows.withColumn(_CHUNK, F.when(is_large, self.chunk))
        chunk_totals = (
            chunked.filter(is_large)
            .groupBy(*chunk_keys)
            .agg(agg_func(value).alias(_CARRY))
        )
        prefix_totals = chunk_totals.withColumn(
            _CARRY, agg_func(_CARRY).over(_preceding_rows_window(self.keys, [_CHUNK]))
        )
        local_prefix = agg_func(value).over(
            _preceding_rows_window(chunk_keys, self.order)
        )
        scanned = null_safe_join(chunked, prefix_totals, chunk_keys, "left").withColumn(
            name, local_prefix
        )
        return scanned.withColumn(name, combine(F.col(name), F.col(_CARRY))).drop(
            _CHUNK, _CARRY
        )


def chunk_hot_keys(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame, ChunkedOrder]:
    """Range-partition hot keys into balanced chunks and return the rows with their ``ChunkedOrder``.

    Chunks stay balanced even if the sort values are clustered. ``rows`` is read more than once, so it should be
    materialized or cheap.
    """
    hot_keys = HotKeys.find(rows, keys)
    if not hot_keys:
        return rows, ChunkedOrder(keys, order_by, None)
    is_hot = hot_keys.contains(keys)
    hot_rows = (
        rows.filter(is_hot)
        .repartitionByRange(*keys, *order_by)
        .withColumn(_RANGE, F.spark_partition_id())
    )
    chunked = rows.filter(~is_hot).unionByName(
        materialize(hot_rows), allowMissingColumns=True
    )
    return chunked, ChunkedOrder(
        keys, order_by, F.col(_RANGE), F.col(_RANGE).isNotNull()
    )


def split_with_overlap(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], overlap: int
) -> DataFrame:
    """Add ``piece`` and ``is_copy`` so a window over ``overlap`` preceding rows can be partitioned by key and piece.

    Hot keys are split by rank, regardless of how their sort values are distributed, and each piece starts with
    copies of the rows just before it. Other keys have a single piece.
    """
    rows, chunked_order = chunk_hot_keys(rows, keys, order_by)
    unsplit = rows.withColumns({"piece": F.lit(0), "is_copy": F.lit(False)})
    if chunked_order.large is None:
        return unsplit
    ranked = chunked_order.sum_before(
        rows.filter(chunked_order.large), F.lit(1), "_rank"
    )
    primary_piece, last_piece = (
        floor_div(F.col("_rank") + offset, ROWS_PER_PIECE) for offset in (0, overlap)
    )
    pieces = ranked.withColumn(
        "piece", F.explode(F.sequence(primary_piece, last_piece))
    )
    pieces = pieces.withColumn("is_copy", F.col("piece") != primary_piece).drop("_rank")
    return unsplit.filter(~chunked_order.large).unionByName(pieces).drop(_RANGE)


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    count: int,
    name: str,
) -> DataFrame:
    """Return the first ``count`` rows of each key, numbered from 1 in column ``name``.

    Each task emits at most ``count`` rows per key, so hot keys do not become a bottleneck.
    """

    def take_top_n(candidates: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
        ranked = candidates.withColumn(
            name,
            F.row_number().over(Window.partitionBy(*partition_keys).orderBy(*order_by)),
        )
        return ranked.filter(F.col(name) <= count)

    if count > MAP_SIDE_RANK_LIMIT:
        rows = take_top_n(
            rows.withColumn(_CHUNK, F.spark_partition_id()), [*keys, _CHUNK]
        ).drop(_CHUNK, name)
    return take_top_n(rows, keys)


def _preceding_rows_window(
    keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
