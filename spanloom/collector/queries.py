"""Collector jobs that run against a dataset in a fresh scratch directory and return their output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanloom import schemas
from spanloom.collector.batching import start_collector
from spanloom.collector.ingest import Quarantine, SpanIngest
from spanloom.collector.transform import SpanRules, transform_spans
from spanloom.collector.verdicts import RequestVerdicts
from spanloom.functions.entries import entry_count
from spanloom.functions.spans import MESSAGE_KEY, STACKTRACE, attribute
from spanloom.operators.otlp_decode import extract_typed_attributes, extract_valid_spans
from spanloom.plans.layout import repartition_for_parallelism
from spanloom.plans.scratch import scratch_path
from spanloom.sources.dataset import Pace, read_table, stream_table
from spanloom.sources.otlp_files import OtlpFiles
from spanloom.sources.table import Table
from spanloom.streaming.runner import Run


def export_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the span table as single-service OTLP documents and return the exported spans."""
    documents = OtlpFiles(spark, scratch_path(spark, "export"))
    documents.export(read_table(spark, data_dir, "spans"))
    return documents.read_spans().select(
        "document_id",
        "service_name",
        *schemas.SPAN_KEY,
        "parent_span_id",
        "span_name",
        "kind_code",
        "status",
        "start_ns",
        "end_ns",
        entry_count("attributes").alias("attribute_count"),
    )


def ingest_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten export requests into span rows and quarantine malformed records."""
    ingest = SpanIngest(spark, scratch_path(spark, "ingest"))
    ingest.add(read_table(spark, data_dir, "span_requests"))
    return ingest.spans().select(
        "request_id",
        *schemas.SPAN_KEY,
        "parent_span_id",
        "service_name",
        "span_name",
        "kind",
        "status_code",
        "start_us",
        "duration_us",
        "arrival_ts",
    )


def ingest_span_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed attributes from all valid received spans, one row per attribute."""
    return extract_typed_attributes(
        extract_valid_spans(
            repartition_for_parallelism(read_table(spark, data_dir, "span_requests"))
        )
    )


def validate_span_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a validation result for each export request and quarantine invalid requests."""
    validation_results = RequestVerdicts(spark, scratch_path(spark, "verdicts"))
    validation_results.add(read_table(spark, data_dir, "span_requests"))
    return validation_results.read().select(
        "request_id", "protocol", "accepted", "rejected", "verdict"
    )


def span_collector_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collector and return the forwarded spans as a downstream receiver would decode them."""
    scratch_dir = scratch_path(spark, "collector")
    output = OtlpFiles(spark, f"{scratch_dir}/documents")
    quarantine = Quarantine(spark, f"{scratch_dir}/quarantine")
    requests = stream_table(spark, data_dir, "span_requests", Pace.cacheable(spark))
    start_collector(
        requests, output, quarantine, Run(f"{scratch_dir}/checkpoint")
    ).awaitTermination()
    return extract_valid_spans(output.read_requests()).select(
        F.col("request_id").cast("string").alias("document_id"),
        "service_name",
        *schemas.SPAN_KEY,
        "span_name",
        "start_ns",
        "end_ns",
    )


def span_transform_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return only messaging and error spans, with stack traces removed and message keys hashed."""
    rules = SpanRules(
        "kind IN ('PRODUCER', 'CONSUMER') OR status_code = 'ERROR'",
        [STACKTRACE],
        [MESSAGE_KEY],
    )
    output = Table(spark, scratch_path(spark, "slim-spans"), schemas.SPAN_SCHEMA)
    output.append(transform_spans(read_table(spark, data_dir, "spans"), rules))
    attribute_columns = (
        entry_count("attributes").alias("attribute_count"),
        attribute(MESSAGE_KEY).alias("message_key"),
    )
    return output.read().select(
        *schemas.SPAN_KEY, "parent_span_id", "span_name", *attribute_columns
    )
