"""Streaming jobs produce the same result when input arrives in chunks and they crash and restart."""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Callable
from functools import partialmethod

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanloom import schemas
from spanloom.catalog import Query, all_queries
from spanloom.collector.ingest import Quarantine
from spanloom.sensors.flow import SensorPipeline
from spanloom.sources.dataset import Pace, stream_files, table_path
from spanloom.sources.keyed_table import KeyedTable
from spanloom.sources.otlp_files import OtlpFiles
from spanloom.sources.table import Table
from spanloom.store.assembly import TraceFragments
from spanloom.store.trace_index import TraceIndex
from spanloom.store.trace_store import TraceStore
from spanloom.streaming.runner import Run
from tests import samples
from tests.compare import assert_matches_sql, assert_same_rows, count_rows, run_sql

QUERIES = all_queries()
CHUNK_COUNT = 2
PRELOADED_TABLES = ("topic_subscriptions", "offset_commits")


class Killed(Exception):
    """Simulates a process crash immediately after an output commit."""


@pytest.fixture
def run_in_pieces(spark, tmp_path, monkeypatch) -> Callable[[Query], DataFrame]:
    """Run a query after each input chunk is added, always in ``tmp_path / "job"``.

    During the last chunk, the job is killed and restarted after every commit.
    """
    original_commit = Table.commit

    def commit_and_crash(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise Killed

    def run(query: Query) -> DataFrame:
        monkeypatch.setattr(
            sys.modules[query.__module__],
            "scratch_path",
            lambda *_: str(tmp_path / "job"),
        )
        monkeypatch.setattr(
            KeyedTable, "fold", partialmethod(KeyedTable.fold, max_commits=1)
        )
        tables = samples.generate_edge_case_tables()
        for chunk_index in range(CHUNK_COUNT):
            chunks = {
                name: _get_chunk(rows, chunk_index)
                for name, rows in tables.items()
                if name not in PRELOADED_TABLES
            }
            samples.write_dataset(
                tmp_path, chunks if chunk_index else {**tables, **chunks}
            )
            if chunk_index == CHUNK_COUNT - 1:
                monkeypatch.setattr(Table, "commit", commit_and_crash)
            result_df = _run_to_completion(lambda: query(spark, str(tmp_path)))
        return result_df

    return run


def _get_chunk(rows: list[dict], chunk_index: int) -> list[dict]:
    return rows[
        len(rows)
        * chunk_index
        // CHUNK_COUNT : len(rows)
        * (chunk_index + 1)
        // CHUNK_COUNT
    ]


def _run_to_completion(job: Callable[[], DataFrame]) -> DataFrame:
    for _ in range(12):
        try:
            return job()
        except (Killed, StreamingQueryException) as error:
            assert isinstance(error, Killed) or "Killed" in str(error), error
    raise AssertionError("the job makes no progress")


def test_multiple_micro_batches_in_one_run_match_sql(spark, tmp_path):
    spans = samples.generate_edge_case_tables()["spans"]
    for offset in range(3):
        samples.write_dataset(tmp_path, {"spans": spans[offset::3]})
    deliveries_df = stream_files(
        spark, table_path(tmp_path, "spans"), schemas.SPAN_SCHEMA, Pace(files=1)
    )
    index = TraceIndex(spark, tmp_path / "index")
    fragments = TraceFragments(spark, tmp_path / "fragments")
    for stream in [
        index.follow(deliveries_df, Run(tmp_path / "1")),
        fragments.follow(deliveries_df, Run(tmp_path / "2")),
    ]:
        stream.awaitTermination()
    fragments.flush()

    assert len(index.history()) == 3
    index_df = index.read().withColumn("services", F.concat_ws(",", "services"))
    assert_matches_sql(index_df, QUERIES["stream_trace_index"], tmp_path)
    assert_matches_sql(fragments.summaries(), QUERIES["assemble_traces"], tmp_path)


def test_merge_exports_each_span_once(spark, run_in_pieces, tmp_path):
    query = QUERIES["sensor_merge_job"]
    assert_matches_sql(run_in_pieces(query), query, tmp_path)
    spans = OtlpFiles(spark, tmp_path / "job/spans").read_spans().collect()
    assert len({(span.trace_id, span.span_id) for span in spans}) == len(spans)
    assert Counter(span.span_name for span in spans) == {
        "pressure-topic process": count_rows(tmp_path, "pressure_topic"),
        "temperature-topic process": count_rows(tmp_path, "temperature_topic"),
        "output-topic publish": count_rows(tmp_path, "tagged_messages"),
    }


def test_retries_are_deduplicated_across_restarts(run_in_pieces, tmp_path):
    deduplicated_df = run_in_pieces(QUERIES["stream_drop_retries"])
    columns = (
        "topic, partition_no, ts, hex(msg_key) AS key_hex, hex(msg_value) AS value_hex"
    )
    assert_same_rows(
        deduplicated_df.drop("record_id"),
        run_sql(tmp_path, f"SELECT DISTINCT {columns} FROM all_messages"),
    )


def test_collector_forwards_and_quarantines_once(spark, run_in_pieces, tmp_path):
    forwarded_df = run_in_pieces(QUERIES["span_collector_job"]).drop("document_id")
    assert_same_rows(
        forwarded_df,
        run_sql(
            tmp_path, f"SELECT {', '.join(forwarded_df.columns)} FROM received_spans"
        ),
    )
    malformed_df = (
        Quarantine(spark, tmp_path / "job/quarantine")
        .read()
        .filter("outcome = 'malformed'")
    )
    expected_sql = "SELECT request_id, payload AS content FROM span_requests ANTI JOIN shaped_requests USING (request_id)"
    assert_same_rows(
        malformed_df.select("request_id", "content"), run_sql(tmp_path, expected_sql)
    )


def test_late_spans_update_fragments(spark, run_in_pieces, tmp_path):
    query = QUERIES["assemble_traces"]
    assert_matches_sql(run_in_pieces(query), query, tmp_path)
    written_df = TraceFragments(spark, tmp_path / "job").spans().select("receipt_id")
    assert_same_rows(written_df, run_sql(tmp_path, "SELECT receipt_id FROM spans"))


def test_trace_store_writes_each_delivery_once(spark, run_in_pieces, tmp_path):
    query = QUERIES["trace_store_job"]
    assert_matches_sql(run_in_pieces(query), query, tmp_path)
    stored_df = (
        TraceStore(spark, tmp_path / "job").blocks.read().select("trace_id", "span_id")
    )
    assert_same_rows(
        stored_df, run_sql(tmp_path, "SELECT trace_id, span_id FROM received_spans")
    )
    explore_query = QUERIES["trace_explore_job"]
    assert_matches_sql(explore_query(spark, str(tmp_path)), explore_query, tmp_path)


def test_pipeline_restarts_do_not_duplicate_messages_or_split_traces(
    spark, run_in_pieces, tmp_path
):
    traced_readings = run_in_pieces(QUERIES["reading_to_trace_job"]).toArrow()
    expected_sql = """
        SELECT DISTINCT tick_id, metric || '-topic' AS source_topic,
            concat_ws('|', upper(metric), reading, epoch_us(ts) // 1000) AS msg_value, 3 AS span_count,
            source_topic || ' publish > ' || source_topic || ' process > output-topic publish' AS path
        FROM tick_readings
    """
    assert_same_rows(
        traced_readings.drop_columns("trace_id"), run_sql(tmp_path, expected_sql)
    )
    stored_df = SensorPipeline(spark, tmp_path / "job").ingest.spans()
    assert_same_rows(
        stored_df.select("trace_id").distinct(), traced_readings.select(["trace_id"])
    )
    assert stored_df.count() == 3 * len(traced_readings)
