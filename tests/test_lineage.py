"""Tests for cross-trace message lineage and for splitting traces merged by a leaked trace context."""

from spanloom import schemas
from spanloom.analytics.dependencies import topic_edges
from spanloom.analytics.queries import split_leaked_traces
from spanloom.analytics.repair import split_leaked_contexts
from spanloom.functions.spans import DESTINATION, OFFSET, PARTITION
from spanloom.functions.times import SECOND
from spanloom.messaging.lineage import find_derived_messages
from tests.bulky import CONTENT_BYTES, SPAN_COUNT, make_large_deliveries
from tests.compare import normalize_rows, run_sql
from tests.samples import START_US, message, make_message_df, span, make_span_df


def make_relay_trace(trace, consumed_offset, produced_offset):
    """Build a trace that consumes one input topic offset and produces another via an internal span."""
    attributes = [
        [(DESTINATION, schemas.INPUT_TOPIC), (PARTITION, "0"), (OFFSET, str(offset))]
        for offset in (consumed_offset, produced_offset)
    ]
    consumer = span(trace, 1, kind="CONSUMER", attributes=attributes[0])
    return [
        consumer,
        span(trace, 2, 1),
        span(trace, 3, 2, kind="PRODUCER", attributes=attributes[1]),
    ]


def test_lineage_finds_shortest_paths_in_cyclic_graph(spark):
    edges = [(offset, (offset + 1) % 40) for offset in range(40)] + [(0, 5), (7, 7)]
    spans = make_span_df(
        spark,
        [
            row
            for trace, edge in enumerate(edges)
            for row in make_relay_trace(trace, *edge)
        ],
    )
    derived_messages = find_derived_messages(
        make_message_df(spark, [message(0, b""), message(99, b"")]), spans
    ).collect()
    assert {row.record_id for row in derived_messages} == {0}
    expected = [
        (offset, offset if offset < 5 else offset - 4) for offset in range(1, 40)
    ]
    assert (
        sorted((int(row.derived_offset), row.hops) for row in derived_messages)
        == expected
    )


def test_topic_edges_label_missing_topics_as_unknown(spark):
    spans = [
        span(1, 1, kind="CONSUMER"),
        span(1, 2, 1, kind="PRODUCER", attributes=[(DESTINATION, "out")]),
    ]
    edges = topic_edges(
        make_span_df(spark, [*spans, span(1, 3, 1, kind="PRODUCER")])
    ).select("from_topic", "to_topic")
    assert normalize_rows(edges) == [("unknown", "out"), ("unknown", "unknown")]


def test_spans_are_reassigned_to_trace_of_nearest_late_producer(spark, dataset):
    spans = {
        (row["trace_id"], row["span_id"]): row
        for row in run_sql(dataset, "FROM stored_spans").to_pylist()
    }

    def find_new_root(row):
        visited = set()
        while row and row["span_id"] not in visited:
            visited.add(row["span_id"])
            parent = spans.get((row["trace_id"], row["parent_span_id"]))
            is_late = (
                parent not in (None, row)
                and row["start_us"] - parent["end_us"] > 10 * SECOND
            )
            if is_late and row["kind"] == "PRODUCER":
                return row["span_id"]
            row = parent
        return None

    roots = {key: root for key, row in spans.items() if (root := find_new_root(row))}
    expected = {
        (*key, None if key[1] == root else spans[key]["parent_span_id"], root)
        for key, root in roots.items()
    }
    reassigned_spans = split_leaked_traces(spark, dataset).collect()
    assert {row[:4] for row in reassigned_spans} == expected and len(
        reassigned_spans
    ) == len(expected) > 0
    new_trace_ids = {row.new_trace_id for row in reassigned_spans}
    assert len(
        {(row.trace_id, row.root_span_id, row.new_trace_id) for row in reassigned_spans}
    ) == len(new_trace_ids)
    assert len(new_trace_ids) == sum(key[1] == root for key, root in roots.items())


def test_new_trace_id_does_not_collide_with_input_ids(spark):
    leaked_trace = [
        span(1, 1),
        span(1, 2, 1, kind="PRODUCER", start_us=START_US + 11 * SECOND),
    ]

    def get_new_trace_id(spans):
        return (
            split_leaked_contexts(make_span_df(spark, spans))
            .filter("old_trace_id IS NOT NULL")
            .first()
            .trace_id
        )

    first_id = get_new_trace_id(leaked_trace)
    assert (
        get_new_trace_id(leaked_trace[::-1])
        == first_id
        != get_new_trace_id([*leaked_trace, span(1, 3, trace_id=first_id)])
    )


def test_traces_without_leaked_context_are_not_shuffled(
    spark, tmp_path, shuffled_bytes
):
    deliveries = make_large_deliveries(spark, tmp_path)
    rows = []
    assert (
        shuffled_bytes(lambda: rows.extend(split_leaked_contexts(deliveries).collect()))
        < CONTENT_BYTES / 4
    )
    assert sorted(row.receipt_id for row in rows) == list(range(SPAN_COUNT))
    assert [row.receipt_id for row in rows if row.old_trace_id] == [1]
