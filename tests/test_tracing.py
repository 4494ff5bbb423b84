"""Tests for span recording and trace context propagation."""

import re

from spanloom.messaging import queries
from spanloom.operators.tracing import Tracer
from spanloom.sensors.queries import (
    sensor_feed_job,
    traced_merge_spans,
    write_topic_records,
)
from tests.compare import assert_same_rows, run_sql
from tests.samples import message, make_message_df, span_id, trace_id, traceparent

TRACEPARENT_PATTERN = re.compile(r"00-(?!0{32})[0-9a-f]{32}-(?!0{16})[0-9a-f]{16}-01")
TRACER = Tracer("relay", "2.0", "relay-07")


def format_traceparent(row) -> str:
    return f"00-{row.trace_id}-{row.span_id}-01"


def test_publishing_starts_one_trace_per_message(spark, dataset):
    published_df = queries.trace_publish(spark, dataset)
    expected_sql = """
        SELECT topic, record_id, topic || ' publish' AS span_name, 'PRODUCER' AS kind, epoch_us(ts) AS start_us,
            1 + coalesce(len(list_filter(headers, lambda h: h.key IS DISTINCT FROM 'traceparent')), 0) AS header_count,
            hex(msg_value) AS value_hex
        FROM all_messages
    """
    assert_same_rows(
        published_df.drop("trace_id", "span_id", "traceparent"),
        run_sql(dataset, expected_sql),
    )
    rows = published_df.collect()
    assert all(
        row.traceparent == format_traceparent(row)
        and TRACEPARENT_PATTERN.fullmatch(row.traceparent)
        for row in rows
    )
    assert len({row.trace_id for row in rows}) == len(rows)
    assert_same_rows(queries.trace_publish(spark, dataset), published_df)


def test_consuming_propagates_only_valid_trace_contexts(spark, dataset):
    consumed_df = queries.trace_consume(spark, dataset)
    expected_sql = """
        SELECT topic, record_id, topic || ' process' AS span_name, 'CONSUMER' AS kind, epoch_us(ts) AS start_us,
            key_text AS message_key, sender_trace_id, sender_span_id AS parent_span_id
        FROM decoded_messages
    """
    assert_same_rows(
        consumed_df.drop("trace_id", "span_id"), run_sql(dataset, expected_sql)
    )
    rows = consumed_df.collect()
    assert all(
        TRACEPARENT_PATTERN.fullmatch(format_traceparent(row))
        and row.sender_trace_id in (None, row.trace_id)
        for row in rows
    )
    assert len({format_traceparent(row) for row in rows}) == len(rows)
    new_trace_ids = [row.trace_id for row in rows if row.sender_trace_id is None]
    assert len(set(new_trace_ids) - {row.sender_trace_id for row in rows}) == len(
        new_trace_ids
    )


def test_merge_links_sender_consumer_and_producer_spans(spark, dataset):
    spans_df = traced_merge_spans(spark, dataset)
    expected_sql = """
        SELECT topic, record_id, 'CONSUMER' AS kind, topic || ' process' AS span_name, sender_trace_id, sender_span_id
        FROM decoded_messages WHERE topic <> 'input-topic'
        UNION ALL
        SELECT topic, record_id, 'PRODUCER', 'output-topic publish', sender_trace_id, sender_span_id
        FROM tagged_messages
    """
    assert_same_rows(
        spans_df.select(*spans_df.columns[:6]), run_sql(dataset, expected_sql)
    )
    rows = spans_df.collect()
    assert len({format_traceparent(row) for row in rows}) == len(rows)
    consumer_spans = {
        (row.topic, row.record_id): row for row in rows if row.kind == "CONSUMER"
    }
    for row in rows:
        consumer_span = consumer_spans[row.topic, row.record_id]
        assert row.trace_id == (row.sender_trace_id or consumer_span.trace_id)
        expected = (
            (row.sender_span_id, None)
            if row is consumer_span
            else (consumer_span.span_id, format_traceparent(row))
        )
        assert (row.parent_span_id, row.sent_traceparent) == expected


def test_publishing_replaces_traceparent_and_preserves_other_headers_and_payload(spark):
    other_headers = [("b", b"\x00"), ("Traceparent", b"kept"), (None, None), ("b", b"")]
    headers = [
        traceparent(1, 1),
        *other_headers[:2],
        traceparent(2, 2),
        *other_headers[2:],
    ]
    published = TRACER.on_publish(
        make_message_df(spark, [message(1, b"v", msg_key=b"k", headers=headers)])
    ).first()
    assert published.headers == [
        *other_headers,
        ("traceparent", format_traceparent(published.publish_span).encode()),
    ]
    assert (
        published.msg_key,
        published.msg_value,
        published.publish_span.parent_span_id,
    ) == (b"k", b"v", None)


def test_consumer_span_has_message_attributes_and_distinct_id_per_group(spark):
    messages_df = make_message_df(
        spark, [message(5, b"abc", headers=[traceparent(1, 1), traceparent(2, 3)])]
    )
    span, other_span = (
        TRACER.consumer_spans(TRACER.on_consume(messages_df, group)).first()
        for group in ("one", "other")
    )
    assert (span.trace_id, span.parent_span_id, span.instance_name) == (
        trace_id(2),
        span_id(3),
        "relay-07",
    )
    assert (other_span.trace_id, other_span.span_id == span.span_id) == (
        trace_id(2),
        False,
    )
    assert dict(span.attributes) == {
        "messaging.destination.name": "input-topic",
        "messaging.destination.partition.id": "0",
        "messaging.message.offset": "5",
        "messaging.message.record_id": "5",
        "messaging.message.body.size": "3",
        "messaging.consumer.group.name": "one",
    }
