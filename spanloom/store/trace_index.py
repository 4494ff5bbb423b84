"""A search index with one row per trace, updated incrementally as spans arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spanloom import schemas
from spanloom.functions.columns import alias_columns
from spanloom.functions.spans import end_us, failed
from spanloom.sources.keyed_table import KeyedTable
from spanloom.streaming.copies import deduplicate_stream
from spanloom.streaming.runner import Run

INDEX_ENTRY_SCHEMA = """
    trace_id string, span_count bigint, start_us bigint, end_us bigint, has_error boolean,
    has_first_span boolean, last_arrival_ts timestamp, services array<string>
"""


class TraceIndex(KeyedTable):
    """Searchable trace metadata, aggregated over all deliveries regardless of how late they arrive.

    State is keyed by span rather than by trace, so state rows do not grow even for an unbounded trace. State is needed
    only to count distinct spans; every other column is a minimum, maximum or set, which duplicates cannot affect.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, INDEX_ENTRY_SCHEMA, ["trace_id"], merge=_combine)

    def follow(self, deliveries: DataFrame, run_config: Run) -> StreamingQuery:
        """Start a streaming query that upserts the traces affected by each batch."""
        index_cols = alias_columns(
            end_us=end_us(),
            has_error=failed(),
            has_first_span=F.col("parent_span_id").isNull(),
            last_arrival_ts=F.col("arrival_ts"),
            services=F.when(F.col("service_name").isNotNull(), F.array("service_name")),
        )
        deduplicated = deduplicate_stream(
            deliveries.select(*schemas.DELIVERY_KEY), schemas.SPAN_KEY, "receipt_id"
        )
        span_counts = deduplicated.select("trace_id", F.lit(1).alias("span_count"))
        span_metadata = deliveries.select(
            "trace_id", "start_us", *index_cols, F.lit(0).alias("span_count")
        )
        entries = span_metadata.unionByName(span_counts, allowMissingColumns=True)

        def upsert_batch(batch: DataFrame, write_id: str) -> None:
            self.upsert(_combine(batch.groupBy("trace_id")), write_id)

        return run_config.start_updates(entries, upsert_batch, self)


def _combine(entries: GroupedData) -> DataFrame:
    aggregates = alias_columns(
        span_count=F.sum("span_count"),
        start_us=F.min("start_us"),
        end_us=F.max("end_us"),
        has_error=F.bool_or("has_error"),
        has_first_span=F.bool_or("has_first_span"),
        last_arrival_ts=F.max("last_arrival_ts"),
        services=F.sort_array(F.array_distinct(F.flatten(F.collect_set("services")))),
    )
    return entries.agg(*aggregates)
