"""Tests for per-task data volume when writing and reading the span upsert table."""

from pyspark.sql import functions as F

from spanloom import schemas
from spanloom.collector.receipts import receive
from spanloom.sources.dataset import read_table
from spanloom.store import upserts
from spanloom.store.upserts import SpanUpsertTable
from tests.bulky import CONTENT_BYTES, SPAN_COUNT, make_large_deliveries
from tests.compare import assert_same_rows
from tests.samples import (
    timestamp_at,
    make_df,
    payload,
    request,
    span,
    make_span_df,
    span_id,
    trace_id,
    make_otlp_span,
    write_dataset,
)


def test_load_shuffles_content_only_for_duplicate_spans(
    spark, tmp_path, shuffled_bytes
):
    table = SpanUpsertTable(spark, tmp_path / "ledger")
    deliveries = make_large_deliveries(spark, tmp_path)
    assert shuffled_bytes(lambda: table.load(deliveries)) < CONTENT_BYTES / 10
    assert shuffled_bytes(lambda: table.load(deliveries)) == 0
    assert tuple(table.spans.read().agg(F.count("*"), F.sum("deliveries")).first()) == (
        SPAN_COUNT,
        SPAN_COUNT + 1,
    )


def test_read_sorts_once_and_prunes_columns(spark, tmp_path):
    table = SpanUpsertTable(spark, tmp_path)
    table.load(make_span_df(spark, [span(1, 1)]))
    table.merge(
        make_df(
            spark, [request(1, payload(make_otlp_span()))], schemas.SPAN_REQUEST_SCHEMA
        )
    )
    plan = (
        table.spans.read()
        .select("span_name", "deliveries")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Sort [") == 1 and "attributes" not in plan


def test_decode_partition_count_scales_with_payload_size(spark, tmp_path, monkeypatch):
    def spy_on_receive(*args):
        received = receive(*args)
        partition_counts.append(received.rdd.getNumPartitions())
        return received

    requests = [request(n, payload(make_otlp_span(1, n + 1)), n) for n in range(100)]
    partition_counts = []
    monkeypatch.setattr(
        upserts, "PAYLOAD_BYTES_PER_TASK", 5 * len(requests[0]["payload"])
    )
    monkeypatch.setattr(upserts, "receive", spy_on_receive)
    table = SpanUpsertTable(spark, tmp_path / "ledger")
    table.merge(
        read_table(
            spark, write_dataset(tmp_path, {"span_requests": requests}), "span_requests"
        )
    )
    assert partition_counts == [20] and table.spans.read().count() == 100


def test_null_keys_null_receipt_ids_and_duplicates_are_counted(spark, tmp_path):
    def make_expected_row(first_delivery, delivery_count, last_arrival_us=0):
        return {
            "origin": "stored",
            **first_delivery,
            "deliveries": delivery_count,
            "last_arrival_ts": timestamp_at(last_arrival_us),
        }

    unique_span = span(1, 1, receipt_id=1)
    duplicate_span = span(1, 2, receipt_id=2, span_name=None)
    null_trace_id_row = span(1, 3, receipt_id=3, trace_id=None)
    null_span_id_row = span(1, 4, receipt_id=4, span_id=None)
    redelivery = null_trace_id_row | {
        "receipt_id": 5,
        "span_name": "later",
        "arrival_ts": timestamp_at(7),
    }
    table = SpanUpsertTable(spark, tmp_path)
    table.load(
        make_df(
            spark,
            [
                unique_span,
                duplicate_span,
                duplicate_span,
                redelivery,
                null_trace_id_row,
                null_span_id_row,
                span(1, 5),
            ],
            schemas.SPAN_SCHEMA,
        )
    )
    requests = [
        request(1, payload(make_otlp_span(1, 2, name="other")), 9),
        request(2, None),
        request(3, ""),
    ]
    for batch in (requests, []):
        table.merge(make_df(spark, batch, schemas.SPAN_REQUEST_SCHEMA))
    null_receipt_id_row = {
        "trace_id": trace_id(1),
        "span_id": span_id(5),
        "origin": None,
    }
    expected = [
        make_expected_row(unique_span, 1),
        make_expected_row(duplicate_span, 3, 9),
        make_expected_row(null_trace_id_row, 2, 7),
        make_expected_row(null_span_id_row, 1),
        make_expected_row(null_receipt_id_row, 1),
    ]
    assert_same_rows(table.spans.read(), make_df(spark, expected, table.spans.schema))
