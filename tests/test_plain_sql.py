"""Tests that each query with a reference SQL statement returns exactly the same result as that statement."""

import pytest

from spanloom.catalog import all_queries
from spanloom.sql import sql_path
from tests.compare import assert_matches_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if sql_path(query).exists()]

# Queries that salt, chunk or redistribute their work on large inputs.
SIZE_DEPENDENT_QUERIES = [
    "adjust_clock_skew",
    "align_readings",
    "approx_hot_message_keys",
    "assemble_traces",
    "call_path_profile",
    "consumer_backlog",
    "end_to_end_latency",
    "error_origins",
    "expire_traces",
    "get_trace",
    "message_delivery_audit",
    "message_lineage",
    "offset_rewinds",
    "out_of_order_processing",
    "partition_health",
    "reading_spikes",
    "resample_readings",
    "resume_consumer_groups",
    "search_descendant_errors",
    "search_spans_by_attribute",
    "search_traces",
    "service_blast_radius",
    "service_graph",
    "span_self_time",
    "span_transform_job",
    "stitch_broken_traces",
    "stream_pair_readings",
    "stuck_sensor_runs",
    "tail_sample_traces",
    "trace_critical_path",
    "trace_integrity_report",
    "write_span_table",
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, dataset, name):
    assert_matches_sql(QUERIES[name](spark, dataset), QUERIES[name], dataset)


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_large_input_code_path_matches_reference_sql(
    spark, awkward_dir, as_if_large, name
):
    assert_matches_sql(QUERIES[name](spark, awkward_dir), QUERIES[name], awkward_dir)
