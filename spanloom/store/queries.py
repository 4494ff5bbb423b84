"""Entry points that run the trace store's jobs and searches on a dataset.

Each job processes all of its input in a new scratch directory and returns a summary of the stored data.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanloom import schemas
from spanloom.functions.columns import alias_columns
from spanloom.functions.entries import entry_count
from spanloom.functions.spans import end_us
from spanloom.functions.times import HOUR, window_start
from spanloom.plans.scratch import materialize, scratch_path
from spanloom.sources.dataset import Pace, read_table, stream_table
from spanloom.store import search
from spanloom.store.assembly import MergedTraces, TraceFragments, sweep_idle_periods
from spanloom.store.block_filters import BlockBloomFilters
from spanloom.store.blocks import SpanBlocks, block_extent_aggregates
from spanloom.store.sampling import SampledTraces
from spanloom.store.trace_index import TraceIndex
from spanloom.store.trace_store import TraceStore
from spanloom.store.upserts import SpanUpsertTable
from spanloom.streaming.runner import Run


def assemble_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the span stream into fragments with a 10-second idle timeout and return one row per fragment."""
    scratch_dir = scratch_path(spark, "fragments")
    fragments = TraceFragments(spark, scratch_dir)
    deliveries = stream_table(spark, data_dir, "spans")
    fragments.follow(deliveries, Run(f"{scratch_dir}/checkpoint")).awaitTermination()
    fragments.flush()
    return fragments.summaries()


def merge_trace_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each trace's fragments, deduplicate its spans and return one row per trace."""
    merged = MergedTraces(spark, scratch_path(spark, "merged-traces"))
    merged.rebuild(read_table(spark, data_dir, "spans"))
    return merged.traces.read()


def idle_period_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the traces that each candidate idle timeout from 1 to 300 seconds would split."""
    return sweep_idle_periods(read_table(spark, data_dir, "spans"))


def trace_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the export requests into a trace store and return one row per stored trace."""
    return _create_populated_store(spark, data_dir).traces()


def trace_explore_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate a trace store, then fetch every trace requested by id or returned by a saved search."""
    requested_ids = search.asked_traces(read_table(spark, data_dir, "trace_lookups"))
    spans = _create_populated_store(spark, data_dir).explore(
        requested_ids, read_table(spark, data_dir, "saved_searches")
    )
    return spans.select(
        *schemas.SPAN_KEY,
        "span_name",
        "duration_us",
        "offset_us",
        "looked_up",
        "searches",
    )


def write_span_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the span stream in five-minute blocks and return per-block statistics."""
    scratch_dir = scratch_path(spark, "span-table")
    blocks = SpanBlocks(spark, f"{scratch_dir}/blocks")
    blocks.follow(
        stream_table(spark, data_dir, "spans"), Run(f"{scratch_dir}/checkpoint")
    ).awaitTermination()
    aggregates = alias_columns(
        min_start_us=F.min("start_us"),
        max_end_us=F.max(end_us()),
        attribute_entries=F.sum(entry_count("attributes")),
    )
    by_block = blocks.read().groupBy("block_start", "arrival_date")
    return by_block.agg(
        F.count("*").alias("row_count"), *block_extent_aggregates(), *aggregates
    )


def compact_span_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write spans in five-minute blocks, compact them and return hourly statistics before and after compaction."""
    blocks = SpanBlocks(spark, scratch_path(spark, "span-table"))
    deliveries = read_table(spark, data_dir, "spans")
    block_stats = blocks.add(deliveries)
    blocks.compact()
    aggregates = alias_columns(blocks_before=F.count("*"), rows_before=F.sum("count"))
    before = block_stats.groupBy(
        window_start("first_us", HOUR).alias("hour_start")
    ).agg(*aggregates)
    after = blocks.read().groupBy(F.col("block_start").alias("hour_start"))
    return before.join(
        after.agg(F.count("*").alias("rows_after"), *block_extent_aggregates()),
        "hour_start",
    )


def expire_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write spans in daily blocks, expire traces older than 48 hours and return deleted and retained counts per day."""
    blocks = SpanBlocks(
        spark,
        scratch_path(spark, "span-table"),
        timedelta(days=1),
        max_file_bytes=2**29,
    )
    blocks.add(read_table(spark, data_dir, "spans"))
    before = materialize(blocks.read().groupBy("arrival_date").count())
    blocks.expire(timedelta(hours=48), grace=timedelta(0))
    after = (
        blocks.read()
        .groupBy("arrival_date")
        .agg(*alias_columns(rows=F.count("*"), traces=F.count_distinct("trace_id")))
    )
    retained_count = F.zeroifnull("rows")
    return before.join(after, "arrival_date", "left").select(
        "arrival_date",
        *alias_columns(
            rows_deleted=F.col("count") - retained_count,
            rows_kept=retained_count,
            traces_kept=F.zeroifnull("traces"),
        ),
    )


def upsert_received_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored spans, upsert the spans from the export requests and return one row per span."""
    table = SpanUpsertTable(spark, scratch_path(spark, "span-ledger"))
    table.load(read_table(spark, data_dir, "spans"))
    table.merge(read_table(spark, data_dir, "span_requests"))
    return table.spans.read().select(
        *schemas.SPAN_KEY,
        "origin",
        "span_name",
        "start_us",
        "deliveries",
        "last_arrival_ts",
    )


def tail_sample_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all failed and slow traces plus 10% of the rest, and return them with their sampling reason."""
    sample = SampledTraces(spark, scratch_path(spark, "sampled-traces"))
    sample.rebuild(read_table(spark, data_dir, "spans"))
    return sample.traces.read()


def stream_trace_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the span stream by trace and return the final index."""
    scratch_dir = scratch_path(spark, "trace-index")
    index = TraceIndex(spark, f"{scratch_dir}/table")
    index.follow(
        stream_table(spark, data_dir, "spans"), Run(f"{scratch_dir}/checkpoint")
    ).awaitTermination()
    return index.read().withColumn("services", F.concat_ws(",", "services"))


def get_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the waterfall rows for every requested trace."""
    requested_ids = search.asked_traces(read_table(spark, data_dir, "trace_lookups"))
    return search.build_waterfall(read_table(spark, data_dir, "spans"), requested_ids)


def search_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest traces matching each saved search."""
    return search.search_traces(
        read_table(spark, data_dir, "spans"),
        read_table(spark, data_dir, "saved_searches"),
    )


def search_spans_by_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest spans matching each saved attribute search."""
    return search.search_spans(
        read_table(spark, data_dir, "spans"),
        read_table(spark, data_dir, "saved_searches"),
    )


def attribute_value_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent values of every span attribute."""
    return search.build_attribute_catalog(read_table(spark, data_dir, "spans"))


def approx_trace_block_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly Bloom filters and return the hours that may contain each requested trace."""
    filters = BlockBloomFilters(spark, scratch_path(spark, "block-filters"))
    filters.add(read_table(spark, data_dir, "spans"))
    requested_ids = search.asked_traces(read_table(spark, data_dir, "trace_lookups"))
    return filters.candidates(requested_ids).withColumnRenamed(
        "block_start", "hour_start"
    )


def _create_populated_store(spark: SparkSession, data_dir: str) -> TraceStore:
    scratch_dir = scratch_path(spark, "trace-store")
    store = TraceStore(spark, scratch_dir)
    requests = stream_table(spark, data_dir, "span_requests", Pace.cacheable(spark))
    store.follow(requests, Run(f"{scratch_dir}/checkpoint")).awaitTermination()
    store.flush()
    return store
