"""Deterministic pseudorandom ordering and sampling, based on a hash in the ``draw`` column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanloom.plans.ordered import ChunkedOrder
from spanloom.plans.scratch import materialize


def with_rank(df: DataFrame, group_col: str) -> DataFrame:
    """Add a zero-based ``rank`` within each group, ordered by ``draw``.

    To avoid skew, the high bits of the hash split each group into evenly sized chunks, roughly one per task.
    """
    chunk_bits = int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ).bit_length()
    return ChunkedOrder(
        [group_col], ["draw"], F.shiftright("draw", 64 - chunk_bits)
    ).sum_before(df, F.lit(1), "rank")


def sample_per_label(df: DataFrame, key_col: str, size: int) -> DataFrame:
    """Sample up to ``size`` distinct ``key_col`` values per ``label``, independent of input row order.

    Only hashes are ranked. The sampled hashes are broadcast to fetch their rows, so the number of labels must be small.
    """
    hashed = df.select("label", key_col, F.xxhash64(key_col).alias("draw"))
    sampled = with_rank(
        materialize(hashed.select("label", "draw").distinct()), "label"
    ).filter(F.col("rank") < size)
    return hashed.join(F.broadcast(sampled), ["label", "draw"], "left_semi").distinct()
