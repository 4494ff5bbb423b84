"""Exact percentiles for groups of any size.

Spark's built-in exact percentile collects a group's values in one task. This module counts equal values first,
uses a coarse histogram to find the bucket containing each target rank, and sorts only those buckets. Buckets
widen with the square root of the value, so both their number and their size stay near the square root of the
value range: about 300,000 for microseconds up to a day, regardless of the row count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanloom.plans.joins import null_safe_join


def exact_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    value_column: str,
    percents: Mapping[str, int],
    sums: Mapping[str, Column],
    weight: str | None = None,
) -> DataFrame:
    """Return one row per group with percentiles of an integer column and sums of per-row expressions.

    Uses the nearest-rank method: percentile p of n values has ascending rank ceil(p * n / 100), with 0 giving the
    minimum and 100 the maximum. ``weight`` names a column of frequency weights. Identical rows are pre-aggregated,
    so ``rows`` should contain only the keys, the value and the columns that ``sums`` needs.
    """
    counts = rows.groupBy(*(name for name in rows.columns if name != weight)).agg(
        F.sum(weight or F.lit(1)).alias("_count")
    )
    counts = counts.withColumn(
        "_bucket",
        F.floor(
            F.signum(value_column) * F.sqrt(F.abs(F.col(value_column).cast("double")))
        ),
    )
    bucket_keys = [*keys, "_bucket"]
    ranks = {name: _rank(percent) for name, percent in percents.items()}

    buckets = counts.groupBy(*bucket_keys).agg(
        F.sum("_count").alias("_size"),
        *(
            F.sum(expr * F.col("_count")).alias(f"_sum_{name}")
            for name, expr in sums.items()
        ),
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_buckets = buckets.withColumns(
        {
            "_below": F.sum("_size").over(running_window) - F.col("_size"),
            "_total": F.sum("_size").over(group_window),
            **{
                f"_sum_{name}": F.sum(f"_sum_{name}").over(group_window)
                for name in sums
            },
        }
    )
    contains_rank = [
        (rank - F.col("_below")).between(1, F.col("_size")) for rank in ranks.values()
    ]
    target_buckets = cumulative_buckets.filter(
        F.array_contains(F.array(*contains_rank), True)
    )

    last_rank = F.col("_below") + F.sum("_count").over(
        Window.partitionBy(*bucket_keys).orderBy(value_column)
    )
    ranked = null_safe_join(counts, target_buckets, bucket_keys).withColumn(
        "_last_rank", last_rank
    )
    return ranked.groupBy(*keys).agg(
        *(F.max(f"_sum_{name}").alias(name) for name in sums),
        *(
            F.min(F.when(F.col("_last_rank") >= rank, F.col(value_column))).alias(name)
            for name, rank in ranks.items()
        ),
    )


def _rank(percent: int) -> Column:
    return F.expr(f"greatest((_total * {percent:d} + 99) div 100, 1)")
