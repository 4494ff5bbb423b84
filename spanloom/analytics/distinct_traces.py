"""Approximate distinct trace counts over any range of hours, using compact hourly sketches."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from spanloom.functions.columns import alias_columns
from spanloom.functions.spans import arrival_us, service
from spanloom.functions.times import HOUR, window_start
from spanloom.sources.keyed_table import KeyedTable

# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14


class TraceSketches(KeyedTable):
    """HyperLogLog sketches of trace IDs, keyed by service and arrival hour."""

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "service_name string, hour_start timestamp, row_count bigint, sketch binary"
        )
        super().__init__(
            spark, path, schema, ["service_name", "hour_start"], merge=_merge_sketches
        )

    def add(self, deliveries: DataFrame, write_id: str | None = None) -> None:
        """Upsert sketches for new deliveries, merging with any existing sketch for the same service and hour."""
        hourly_groups = deliveries.groupBy(
            service(), window_start(arrival_us(), HOUR).alias("hour_start")
        )
        aggs = alias_columns(
            row_count=F.count("*"), sketch=F.hll_sketch_agg("trace_id", SKETCH_BITS)
        )
        self.upsert(hourly_groups.agg(*aggs), write_id)

    def hourly(self, trailing_hours: int = 24) -> DataFrame:
        """Estimate distinct traces per service for each hour and for the trailing window that ends with that hour."""
        trailing_window = (
            Window.partitionBy("service_name")
            .orderBy(F.unix_micros("hour_start"))
            .rangeBetween(-(trailing_hours - 1) * HOUR, 0)
        )
        estimates = alias_columns(
            hour_traces=F.hll_sketch_estimate("sketch"),
            day_traces=F.hll_sketch_estimate(
                F.hll_union_agg("sketch").over(trailing_window)
            ),
        )
        return self.read().select(*self.keys, "row_count", *estimates)

    def between(self, start: datetime, end: datetime) -> DataFrame:
        """Estimate distinct ``traces`` per service over the hours that start in ``[start, end)``."""
        hourly_sketches = self.read().filter(
            (F.col("hour_start") >= start) & (F.col("hour_start") < end)
        )
        merged = _merge_sketches(hourly_sketches.groupBy("service_name"))
        return merged.select(
            "service_name", "row_count", F.hll_sketch_estimate("sketch").alias("traces")
        )


def _merge_sketches(sketches: GroupedData) -> DataFrame:
    return sketches.agg(
        *alias_columns(row_count=F.sum("row_count"), sketch=F.hll_union_agg("sketch"))
    )
