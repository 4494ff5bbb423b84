"""Tail sampling: decide whether to retain each trace after all of its spans have been received."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanloom import schemas
from spanloom.functions.times import to_micros
from spanloom.operators.deliveries import deduplicate_spans, summarize_traces
from spanloom.plans.joins import lookup_join
from spanloom.sources.table import Table

SAMPLED_TRACE_SCHEMA = (
    "trace_id string, reason string, weight int, span_count bigint, duration_us bigint"
)


class SampledTraces:
    """Stores all failed and slow traces plus one in ``baseline`` of the rest, each with all of its spans.

    Baseline sampling is deterministic on trace id, so every run and every site retains the same traces.
    ``weight`` is the number of traces that a sampled trace represents.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        slow_threshold: timedelta = timedelta(seconds=5),
        baseline: int = 10,
    ):
        self.traces = Table(spark, f"{path}/traces", SAMPLED_TRACE_SCHEMA)
        self.spans = Table(spark, f"{path}/spans", schemas.SPAN_SCHEMA)
        self.slow = slow_threshold
        self.baseline = baseline

    def rebuild(self, deliveries: DataFrame) -> None:
        """Sample traces from the deliveries and overwrite both tables."""
        in_baseline = (
            F.conv(F.right("trace_id", F.lit(8)), 16, 10).cast("bigint") % self.baseline
            == 0
        )
        reason = (
            F.when(F.col("error_spans") > 0, "error")
            .when(F.col("duration_us") >= to_micros(self.slow), "slow")
            .when(in_baseline, "baseline")
        )
        sampled = (
            summarize_traces(deliveries)
            .withColumn("reason", reason)
            .filter(F.col("reason").isNotNull())
        )
        weight = F.when(F.col("reason") == "baseline", self.baseline).otherwise(1)
        self.traces.replace(
            self.traces.snapshot(), sampled.withColumn("weight", weight)
        )

        sampled_ids = self.traces.read().select("trace_id")
        sampled_deliveries = lookup_join(
            deliveries, sampled_ids, ["trace_id"], "left_semi", ["receipt_id"]
        )
        self.spans.replace(self.spans.snapshot(), deduplicate_spans(sampled_deliveries))
