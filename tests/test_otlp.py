"""Tests for exporting, forwarding and ingesting OTLP documents."""

import json
from collections import Counter

from spanloom import schemas
from spanloom.collector import queries
from spanloom.collector.batching import start_collector
from spanloom.collector.ingest import Quarantine, SpanIngest
from spanloom.collector.verdicts import RequestVerdicts, with_verdict
from spanloom.operators.otlp_decode import extract_typed_attributes, extract_valid_spans
from spanloom.sources.dataset import read_table, stream_table
from spanloom.sources.otlp_files import OtlpFiles
from spanloom.streaming.runner import Run
from tests.compare import assert_same_rows, normalize_rows, run_sql
from tests.samples import (
    make_df,
    payload,
    request,
    span,
    make_span_df,
    make_otlp_span,
    write_dataset,
)


def documents(files: OtlpFiles) -> list[list[tuple]]:
    """Parse each document into a list of (resource, scope, span) tuples using Python's json module."""
    return [
        [
            (resource_spans["resource"], scope_spans["scope"], otlp_span)
            for resource_spans in json.loads(row.payload)["resourceSpans"]
            for scope_spans in resource_spans["scopeSpans"]
            for otlp_span in scope_spans["spans"]
        ]
        for row in files.read().collect()
    ]


def requests(spark, *payloads):
    return make_df(
        spark,
        [request(request_id, text) for request_id, text in enumerate(payloads)],
        schemas.SPAN_REQUEST_SCHEMA,
    )


def test_export_writes_every_delivery_to_bounded_single_service_documents(
    spark, dataset
):
    exported = queries.export_spans(spark, dataset)
    expected_sql = """
        SELECT service_name, trace_id, span_id, parent_span_id, span_name,
            coalesce(list_position(['INTERNAL', 'SERVER', 'CLIENT', 'PRODUCER', 'CONSUMER'], kind), 0) AS kind_code,
            coalesce(list_position(['OK', 'ERROR'], status_code), 0) AS status, start_us * 1000 AS start_ns,
            (start_us + duration_us) * 1000 AS end_ns, coalesce(len(attributes), 0) AS attribute_count
        FROM spans
    """
    assert_same_rows(exported.drop("document_id"), run_sql(dataset, expected_sql))
    span_counts = Counter(
        normalize_rows(exported.select("document_id", "service_name"))
    )
    assert max(span_counts.values()) <= 512
    assert len(span_counts) == len({document_id for document_id, _ in span_counts})


def test_spans_round_trip_through_export_and_ingest(spark, awkward_dir, tmp_path):
    original = read_table(spark, awkward_dir, "spans").drop("receipt_id", "arrival_ts")
    files = OtlpFiles(spark, tmp_path)
    files.export(original, max_spans=7)
    assert_same_rows(
        extract_valid_spans(files.read_requests()).select(*original.columns), original
    )


def test_export_fills_documents_to_max_spans_and_omits_null_service(spark, tmp_path):
    files = OtlpFiles(spark, tmp_path)
    files.export(
        make_span_df(spark, [span(1, 1, service_name=None)] * 10).coalesce(1),
        max_spans=4,
    )
    assert sorted(map(len, documents(files))) == [2, 4, 4]
    assert documents(files)[0][0][0] == {"attributes": []}
    assert files.read_spans().select("document_id").distinct().count() == 3


def test_collector_forwards_spans_unchanged_in_bounded_documents(spark, tmp_path):
    values = [
        {"stringValue": 'é"\n'},
        {"intValue": "5"},
        {"doubleValue": 0.25},
        {"boolValue": True},
        {},
    ]
    values += [{"bytesValue": "AAE="}, {"arrayValue": {"values": [{"intValue": "1"}]}}]
    attributes = [{"key": "k", "value": value} for value in values]
    span_fields = {
        "name": "n",
        "kind": 3,
        "attributes": attributes,
        "status": {"code": 2, "message": "m"},
        "flags": 257,
    }
    span_fields |= {
        "parentSpanId": "AB" * 8,
        "events": [{"name": "retry", "timeUnixNano": "7"}],
        "traceState": "a=b",
    }
    resource = {"attributes": attributes}
    scope = {"name": "hooks", "version": "1"}
    edge_case_fields = {
        "kind": "SPAN_KIND_SERVER",
        "status": {"code": "STATUS_CODE_ERROR"},
        "attributes": 7,
        "future": [1.5],
    }
    spans = [
        *(make_otlp_span(1, span_no, **span_fields) for span_no in range(1, 5)),
        make_otlp_span(1, 5, **edge_case_fields),
    ]
    resource_spans = {
        "resource": resource,
        "scopeSpans": [{"scope": scope, "spans": spans}],
    }
    request_body = json.dumps({"resourceSpans": [resource_spans]}, indent=1)
    stream = stream_table(
        spark,
        write_dataset(tmp_path, {"span_requests": [request(1, request_body)]}),
        "span_requests",
    )
    output = OtlpFiles(spark, tmp_path / "output")
    start_collector(
        stream, output, Quarantine(spark, tmp_path / "bad"), Run(tmp_path / "run"), 2
    ).awaitTermination()

    assert sorted(map(len, documents(output))) == [1, 2, 2]
    forwarded = sorted(sum(documents(output), []), key=lambda entry: entry[2]["spanId"])
    assert forwarded == [(resource, scope, otlp_span) for otlp_span in spans]


def test_collector_forwards_every_valid_span_in_real_traffic(spark, data_dir):
    forwarded = queries.span_collector_job(spark, data_dir).drop("document_id")
    assert_same_rows(
        forwarded,
        run_sql(data_dir, f"SELECT {', '.join(forwarded.columns)} FROM received_spans"),
    )


def test_nanosecond_conversion_uses_exact_integer_division(spark):
    timestamps = {
        "startTimeUnixNano": "1704067207179575999",
        "endTimeUnixNano": 2**63 - 1,
    }
    decoded = extract_valid_spans(
        requests(spark, payload(make_otlp_span(**timestamps)))
    ).first()
    assert (decoded.start_us, decoded.start_us + decoded.duration_us) == (
        1704067207179575,
        (2**63 - 1) // 1000,
    )


def test_invalid_input_is_quarantined_without_affecting_valid_spans(spark, tmp_path):
    # Synthetic payloads: one is truncated and one contains an invalid span ID.
    truncated = payload(make_otlp_span())[:40]
    ingest = SpanIngest(spark, tmp_path)
    ingest.add(
        requests(
            spark,
            truncated,
            payload(make_otlp_span(1, 1), {"spanId": "nope"}, make_otlp_span(1, 2)),
            None,
            "{}",
        )
    )
    assert normalize_rows(ingest.spans().select("request_id")) == [(1,), (1,)]
    assert normalize_rows(
        ingest.quarantine().select("request_id", "outcome", "content")
    ) == [
        (0, "malformed", truncated),
        (1, "invalid_span", '{"spanId":"nope"}'),
        (2, "malformed", None),
    ]


def test_requests_with_dropped_spans_are_quarantined_verbatim(spark, tmp_path):
    payloads = [
        " not json\n",
        payload({}),
        payload({}, make_otlp_span()),
        payload(make_otlp_span()),
        "{}",
    ]
    verdicts = RequestVerdicts(spark, tmp_path)
    verdicts.add(requests(spark, *payloads))
    quarantined = (
        verdicts.quarantine()
        .orderBy("request_id")
        .select("verdict", "payload")
        .collect()
    )
    assert quarantined == list(zip(["malformed", "rejected", "partial"], payloads))


def test_spans_are_validated_independently_and_verdicts_match_ingested_spans(spark):
    def with_duplicate_key(text):
        return text.replace("{", '{"unknown":1,"unknown":2,', 1)

    valid_span = make_otlp_span(1, 1)
    quoted_kind_span = make_otlp_span(1, 2, kind="2")
    float_time_span = make_otlp_span(1, 3, endTimeUnixNano=1000.0)
    invalid_attributes = [3, {"key": "k", "value": []}, {"name": "no"}]
    # Each case is (synthetic payload, expected kind and status of its valid spans, expected verdict).
    cases = [
        (
            with_duplicate_key(payload(valid_span, {"kind": "server"})),
            ["UNSPECIFIED UNSET"],
            "partial",
        ),
        (
            with_duplicate_key(payload(valid_span, quoted_kind_span)),
            ["UNSPECIFIED UNSET", "SERVER UNSET"],
            "accepted",
        ),
        (payload(float_time_span), [], "rejected"),
        (payload(float_time_span, quoted_kind_span), ["SERVER UNSET"], "partial"),
        (
            payload(make_otlp_span(kind=True, status={"code": 2.9})),
            ["UNSPECIFIED UNSET"],
            "accepted",
        ),
        (
            payload(
                {
                    "attributes": invalid_attributes,
                    **valid_span,
                    "kind": 4,
                    "status": {"code": 2},
                }
            ),
            ["PRODUCER ERROR"],
            "accepted",
        ),
        (
            payload(valid_span) + ',{"endOfPayload":"here","marker":0}]} junk',
            [],
            "malformed",
        ),
        (payload(valid_span, json.dumps(quoted_kind_span)), [], "malformed"),
        (
            payload(make_otlp_span(name="{}", unfit=1, kind=5)),
            ["CONSUMER UNSET"],
            "accepted",
        ),
    ]
    requests_df = requests(spark, *(text for text, _, _ in cases))
    spans = extract_valid_spans(requests_df).orderBy("span_id").collect()
    for verdict in with_verdict(requests_df).collect():
        ingested = [
            f"{span.kind} {span.status_code}"
            for span in spans
            if span.request_id == verdict.request_id
        ]
        assert (verdict.payload, ingested, verdict.verdict) == cases[verdict.request_id]
        assert verdict.accepted == len(ingested)


def test_mistyped_attribute_values_are_not_coerced(spark):
    values = [{"boolValue": 7}, {"doubleValue": True}, {"intValue": 1.5}, 5]
    values += [{"doubleValue": "NaN"}, {"boolValue": True}]
    spans = extract_valid_spans(
        requests(
            spark,
            payload(make_otlp_span(attributes=[{"value": value} for value in values])),
        )
    )
    typed_attributes = extract_typed_attributes(spans).orderBy("entry_no").collect()
    assert [row.value_type for row in typed_attributes] == ["other"] * 4 + [
        "double",
        "bool",
    ]


def test_receipt_ids_are_unique_and_in_arrival_order_across_batches(spark, tmp_path):
    def make_request(request_id, received_us, *span_names):
        return request(
            request_id,
            payload(*(make_otlp_span(name=name) for name in span_names)),
            received_us,
        )

    ingest = SpanIngest(spark, tmp_path)
    ingest.add(
        make_df(
            spark,
            [
                make_request(1, 7, "d"),
                make_request(9, 0, "b", "c"),
                make_request(3, 0, "a"),
            ],
            schemas.SPAN_REQUEST_SCHEMA,
        )
    )
    ingest.add(
        make_df(
            spark,
            [make_request(1, 7, "e"), make_request(1, 7, "e")],
            schemas.SPAN_REQUEST_SCHEMA,
        )
    )
    name_by_receipt_id = dict(
        ingest.spans().select("receipt_id", "span_name").collect()
    )
    assert [
        name_by_receipt_id[receipt_id] for receipt_id in sorted(name_by_receipt_id)
    ] == list("abcdee")
