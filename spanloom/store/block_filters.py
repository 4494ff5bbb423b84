"""Per-block Bloom filters that let a lookup skip blocks that cannot contain a trace.

Each filter is a sequence of 64-bit words, and all bits for a trace are set in the same word (a blocked Bloom
filter; Putze, Sanders and Singler, 2007). With one row per word, filters of any size can be built with an
aggregation and probed with an equi-join, and no task has to hold an entire filter.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanloom.functions.spans import arrival_us
from spanloom.functions.times import to_micros, window_start
from spanloom.plans.joins import lookup_join
from spanloom.plans.scratch import materialize
from spanloom.sources.table import Table

# Allocating at least 16 bits per trace keeps the false positive rate near or below 0.5%.
TRACES_PER_WORD = 4
BITS_PER_TRACE = 6

MIN_JOIN_WORDS = 256


class BlockBloomFilters(Table):
    """One Bloom filter per arrival-time block. ``words`` is the filter length, a power of two sized to the block."""

    def __init__(
        self, spark: SparkSession, path: str, period: timedelta = timedelta(hours=1)
    ):
        super().__init__(
            spark,
            path,
            "block_start timestamp, words bigint, word_no bigint, bits bigint",
        )
        self.period_us = to_micros(period)

    def add(self, deliveries: DataFrame, write_id: str | None = None) -> None:
        """Append filters for the deliveries. Each write adds a separate filter for every block it touches."""
        if self.find(write_id):
            return
        block_traces = deliveries.select(
            window_start(arrival_us(), self.period_us).alias("block_start"),
            "trace_id",
            "receipt_id",
        )
        min_words = F.greatest(
            F.approx_count_distinct("trace_id") / TRACES_PER_WORD, F.lit(1)
        )
        sizes = block_traces.groupBy("block_start").agg(
            F.pow(2, F.ceil(F.log2(min_words))).cast("bigint").alias("words")
        )
        with_sizes = lookup_join(
            block_traces, materialize(sizes), ["block_start"], "inner", ["receipt_id"]
        )
        filters = with_sizes.groupBy("block_start", "words", _word_index()).agg(
            F.bit_or(_bit_mask()).alias("bits")
        )
        self.append(filters, write_id)

    def candidates(self, trace_ids: DataFrame) -> DataFrame:
        """Return each ``trace_id`` with the ``block_start`` of every block containing it. May include false positives."""
        # Tile short filters to avoid join skew on their few words. This does not change the result.
        length = F.greatest("words", F.lit(MIN_JOIN_WORDS))
        tiled_word_no = F.explode(F.sequence("word_no", length - 1, "words")).alias(
            "word_no"
        )
        filters = self.read().select(
            "block_start", "bits", length.alias("words"), tiled_word_no
        )
        lengths = self.read().agg(F.collect_set(length)).scalar()
        probes = trace_ids.withColumn("lengths", lengths).withColumn(
            "words", F.explode("lengths")
        )
        joined = probes.select(
            "trace_id", "words", _word_index(), _bit_mask().alias("mask")
        ).join(filters, ["words", "word_no"])
        return (
            joined.filter("bits & mask = mask")
            .select("trace_id", "block_start")
            .distinct()
        )


def _word_index() -> Column:
    return F.pmod(F.xxhash64("trace_id"), F.col("words")).alias("word_no")


def _bit_mask() -> Column:
    digest = F.xxhash64("trace_id", F.lit("bits"))
    positions = [
        F.shiftright(digest, 6 * index).bitwiseAND(63).cast("int")
        for index in range(BITS_PER_TRACE)
    ]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in positions
    ]
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
