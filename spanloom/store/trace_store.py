"""A streaming job that ingests export requests into a trace store, and queries over that store."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spanloom import schemas
from spanloom.collector.ingest import Quarantine
from spanloom.collector.receipts import receive_next_batch
from spanloom.functions.columns import alias_columns
from spanloom.functions.spans import end_us
from spanloom.plans.joins import lookup_join
from spanloom.plans.scratch import materialize
from spanloom.sources.keyed_table import KeyedTable
from spanloom.sources.otlp_files import FILE_PROTOCOL
from spanloom.sources.time_log import period_of
from spanloom.store.assembly import IDLE_PERIOD, ClosingFragments, TraceAssembler
from spanloom.store.block_filters import BlockBloomFilters
from spanloom.store.blocks import BLOCK_BYTES, BLOCK_PERIOD, SpanBlocks
from spanloom.store.search import find_matching_traces
from spanloom.streaming.runner import Run

_DELIVERY_AGG_COLUMNS = ("least_start_us", "greatest_end_us")


class TraceStore:
    """Validates requests, stores every delivery in blocks, and merges closed fragments into their traces.

    Spans are deduplicated by keeping the first delivery in the lowest-numbered request. Documents read from files
    have no request number, so among those the earliest arrival is kept.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        idle: timedelta = IDLE_PERIOD,
        block_period: timedelta = BLOCK_PERIOD,
        block_bytes: int = BLOCK_BYTES,
    ):
        self.quarantine = Quarantine(spark, f"{path}/quarantine")
        self.blocks = SpanBlocks(spark, f"{path}/blocks", block_period, block_bytes)
        self.filters = BlockBloomFilters(spark, f"{path}/filters", block_period)
        self._assembler = TraceAssembler(
            spark, path, self.blocks.during, self._merge_fragments, idle
        )
        schema = f"{schemas.SPAN_SCHEMA}, request_no bigint, least_start_us bigint, greatest_end_us bigint"
        self._spans = KeyedTable(
            spark, f"{path}/trace_spans", schema, schemas.SPAN_KEY, self._first_copy
        )
        self._content = [
            name
            for name in self._spans.columns
            if name not in (*schemas.SPAN_KEY, *_DELIVERY_AGG_COLUMNS)
        ]

    def follow(self, requests: DataFrame, run_config: Run) -> StreamingQuery:
        """Start ingesting a request stream. Each batch is cached after parsing, so rate-limit any backlog."""

        def ingest_batch(batch: DataFrame, write_id: str) -> None:
            flattened, receipts = receive_next_batch(batch, self.quarantine, write_id)
            request_no = F.when(F.col("protocol") != FILE_PROTOCOL, F.col("request_id"))
            numbered = flattened.withColumn("request_no", request_no)
            columns = [*schemas.SPAN_KEY, *self._content]
            with self.quarantine.screening(
                numbered, columns, write_id, receipts
            ) as deliveries:
                self.filters.add(deliveries, write_id)
                self.blocks.add(deliveries, write_id)
                if commit := self.blocks.find(write_id):
                    self._assembler.add(deliveries, period_of(commit), write_id)

        return run_config.start(requests, ingest_batch, cache=False)

    def flush(self) -> None:
        """Merge the fragments that are still open. Call this after the stream has stopped gracefully."""
        self._assembler.flush()

    def spans(self) -> DataFrame:
        """Return the deduplicated spans of all closed fragments."""
        return self._spans.read().drop("request_no", *_DELIVERY_AGG_COLUMNS)

    def traces(self) -> DataFrame:
        """Return one row per stored trace with its arrival stats, span count and time bounds across all deliveries."""
        arrival_aggs = alias_columns(
            fragments=F.count("*"), deliveries=F.sum("events"), last_us=F.max("last_us")
        )
        arrival_stats = (
            self._assembler.closed_fragments().groupBy("trace_id").agg(*arrival_aggs)
        )
        span_aggs = alias_columns(
            span_count=F.count("*"),
            start_us=F.min("least_start_us"),
            end_us=F.max("greatest_end_us"),
        )
        traces = arrival_stats.join(
            self._spans.read().groupBy("trace_id").agg(*span_aggs), "trace_id"
        )
        return traces.withColumn("last_arrival_ts", F.timestamp_micros("last_us")).drop(
            "last_us"
        )

    def blocks_for(self, trace_ids: DataFrame) -> DataFrame:
        """Return the deliveries in blocks whose Bloom filters match any of the trace ids. Other blocks are pruned."""
        block_starts = (
            self.filters.candidates(trace_ids.select("trace_id"))
            .select(F.unix_seconds("block_start"))
            .distinct()
        )
        return self.blocks.covering([row[0] for row in block_starts.collect()])

    def explore(self, trace_ids: DataFrame, searches: DataFrame) -> DataFrame:
        """Return the deduplicated spans of traces requested by ``trace_id`` or returned by a search.

        Adds ``offset_us`` from the trace's start, whether it was ``looked_up``, and how many ``searches`` return it.
        """
        search_hits = find_matching_traces(self.spans(), searches).select(
            "trace_id", "search_id"
        )
        matches_by_trace = (
            trace_ids.select("trace_id")
            .unionByName(search_hits, allowMissingColumns=True)
            .groupBy("trace_id")
        )
        match_aggs = alias_columns(
            looked_up=F.bool_or(F.col("search_id").isNull()),
            searches=F.count("search_id"),
        )
        target_traces = materialize(matches_by_trace.agg(*match_aggs))
        deliveries = lookup_join(
            self.blocks_for(target_traces),
            target_traces,
            ["trace_id"],
            "left_semi",
            ["receipt_id"],
        )
        first_deliveries = deliveries.groupBy(*schemas.SPAN_KEY).agg(self._first())
        spans = materialize(
            first_deliveries.select(*schemas.SPAN_KEY, "first.*").drop("request_no")
        )
        traces = (
            spans.groupBy("trace_id")
            .agg(F.min("start_us").alias("began_us"))
            .join(target_traces, "trace_id")
        )
        enriched_spans = lookup_join(
            spans, materialize(traces), ["trace_id"], "inner", ["span_id"]
        )
        return enriched_spans.withColumn(
            "offset_us", F.col("start_us") - F.col("began_us")
        ).drop("began_us")

    def _merge_fragments(self, fragments: ClosingFragments, write_id: str) -> None:
        deliveries = fragments.deliveries.withColumns(
            {"least_start_us": F.col("start_us"), "greatest_end_us": end_us()}
        )
        self._spans.upsert(
            self._first_copy(deliveries.groupBy(*schemas.SPAN_KEY)), write_id
        )

    def _first_copy(self, deliveries_by_span: GroupedData) -> DataFrame:
        """Keep each span's first delivery and its overall time bounds.

        The merge is idempotent, so a fragment revised by a late row needs no rollback.
        """
        bounds_aggs = alias_columns(
            least_start_us=F.min("least_start_us"),
            greatest_end_us=F.max("greatest_end_us"),
        )
        return deliveries_by_span.agg(self._first(), *bounds_aggs).select(
            *schemas.SPAN_KEY, "first.*", *_DELIVERY_AGG_COLUMNS
        )

    def _first(self) -> Column:
        return F.min_by(
            F.struct(*self._content), F.struct("request_no", "receipt_id")
        ).alias("first")
