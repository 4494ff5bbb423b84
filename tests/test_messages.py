"""Tests for decoding, tagging, serializing and intercepting messages."""

import random
import time

import pytest
from pyspark.sql import functions as F

from spanloom import schemas
from spanloom.functions.entries import append_header
from spanloom.functions.spans import CONSUMER_GROUP, DESTINATION, OFFSET, PARTITION
from spanloom.messaging.audit import find_dead_letters
from spanloom.messaging.relay import uppercase_messages
from spanloom.operators.messages import (
    co_flat_map,
    decode_records,
    serialize,
    with_interceptors,
)
from spanloom.sensors import merge
from spanloom.sensors.feed import SensorFeed, route_readings
from spanloom.sensors.metrics import PRESSURE
from spanloom.sensors.queries import (
    co_flat_map_readings,
    numeric_temperatures,
    pressure_pieces,
)
from spanloom.sensors.readings import ValidatedReadings, with_verdict
from spanloom.sources.table import Table
from spanloom.sources.text_log import TextLog
from spanloom.sources.topics import FileTopics, TopicArchive
from spanloom.streaming.runner import Run
from tests.compare import assert_matches_sql, normalize_rows
from tests.samples import (
    START_US,
    timestamp_at,
    make_df,
    message,
    make_message_df,
    span,
    make_span_df,
)

START_MS = START_US // 1000


def values(spark, *payloads):
    return make_message_df(
        spark, [message(i, value) for i, value in enumerate(payloads)]
    )


def test_decoding_replaces_invalid_utf8_like_python(spark):
    # Synthetic byte strings sampled from the boundary values of UTF-8's byte ranges.
    boundary_bytes = [
        0x00,
        0x41,
        0x80,
        0x8F,
        0x90,
        0x9F,
        0xA0,
        0xBF,
        0xC0,
        0xC2,
        0xE0,
        0xE2,
        0xED,
        0xEF,
        0xF0,
        0xF4,
        0xF5,
        0xFF,
    ]
    rng = random.Random(0)
    payloads = [
        bytes(rng.choices(boundary_bytes, k=rng.randrange(7))) for _ in range(5000)
    ]
    decoded = decode_records(values(spark, *payloads)).orderBy("record_id").collect()
    assert [row.msg_value for row in decoded] == [
        payload.decode(errors="replace") for payload in payloads
    ]


def test_uppercase_uses_full_unicode_case_mapping_and_preserves_nulls(spark):
    texts = ["message-0", "straße", "ŉ ǰ ΐ ﬃ", "iı", "ǆ", "ς", " padded\n", ""]
    relayed = (
        uppercase_messages(values(spark, *(text.encode() for text in texts), None))
        .orderBy("record_id")
        .collect()
    )
    assert [row.msg_value for row in relayed] == [
        *(text.upper().encode() for text in texts),
        None,
    ]
    assert {(row.topic, row.msg_key, row.headers) for row in relayed} == {
        ("output-topic", None, None)
    }


def test_payload_round_trips_through_tagging_and_parsing(spark):
    texts = ["1013", "", "a|b|", "|", "100%s", "{}", " 7\n", "é"]
    lines = merge.tag_readings(
        values(spark, *(text.encode() for text in texts), None), PRESSURE, clock="ts"
    )
    assert {row.msg_value for row in lines.collect()} == {
        f"PRESSURE|{text}|{START_MS}" for text in texts
    }
    expected = {
        ("PRESSURE", text, START_US, 1013 if text == "1013" else None) for text in texts
    }
    assert set(normalize_rows(merge.parse_tagged_lines(lines))) == expected


def test_parsing_tolerates_untagged_lines(spark):
    lines = spark.createDataFrame(
        [("MESSAGE-0",), ("A|b|soon",), (None,)], "msg_value string"
    )
    expected = {
        ("MESSAGE-0", None, None, None),
        ("A", "b", None, None),
        (None, None, None, None),
    }
    assert set(normalize_rows(merge.parse_tagged_lines(lines))) == expected


def test_tagging_defaults_to_processing_time(spark):
    before_ms = int(time.time() * 1000)
    line = merge.tag_readings(values(spark, b"900"), PRESSURE).first().msg_value
    assert before_ms <= int(line.split("|")[-1]) <= time.time() * 1000


def test_record_key_is_serialized_only_when_send_key_is_set(spark):
    records = merge.merge_records(
        values(spark, b"900", b"900"), values(spark, b"25"), clock="ts"
    )
    assert (
        normalize_rows(merge.serialize_sensor_records(records).select("msg_key"))
        == [(None,)] * 3
    )
    keys = merge.serialize_sensor_records(records, send_key=True).select("msg_key")
    assert normalize_rows(keys) == [
        (b"pressure-key",),
        (b"pressure-key",),
        (b"temperature-key",),
    ]


def test_tick_is_routed_per_metric_and_logged_once(spark, tmp_path):
    tick = {
        "tick_id": 1,
        "sensor_name": "roof",
        "ts": timestamp_at(0),
        "pressure": 1199,
        "temperature": None,
    }
    ticks = make_df(spark, [tick], schemas.SENSOR_TICK_SCHEMA)
    routed = route_readings(ticks).select("topic", "msg_key", "msg_value", "headers")
    assert normalize_rows(routed) == [
        (
            "pressure-topic",
            b"pressure",
            b"1199",
            [{"key": "sensor-name", "value": b"roof"}],
        )
    ]
    log = TextLog(spark, tmp_path / "log")
    SensorFeed(FileTopics(spark, tmp_path / "topics"), log=log).publish(ticks)
    assert normalize_rows(log.read()) == [
        (1, "roof", "Sent Pressure: 1199 hPa | Sent Temperature: null °C")
    ]


def test_streaming_co_flat_map_matches_batch_sql(spark, awkward_dir, tmp_path):
    streams = map(TopicArchive(spark, awkward_dir).stream, schemas.SENSOR_TOPICS)
    merged = co_flat_map(*streams, pressure_pieces, numeric_temperatures)
    output = Table(spark, tmp_path / "output", merged.schema.toDDL())
    Run(tmp_path / "checkpoint").start(merged, output.append).awaitTermination()
    assert_matches_sql(output.read(), co_flat_map_readings, awkward_dir)


def test_co_flat_map_rejects_mismatched_output_schemas(spark):
    numbers = spark.range(1)
    with pytest.raises(TypeError, match="one type"):
        co_flat_map(
            numbers,
            numbers,
            lambda df: df,
            lambda df: df.selectExpr("string(id) AS id"),
        )


def test_interceptors_run_in_order_before_and_after_job(spark):
    def make_header_interceptor(name):
        return lambda messages: messages.withColumn(
            "headers", append_header("headers", name, "msg_value")
        )

    def job(messages):
        return serialize(
            decode_records(messages), "out", F.reverse("msg_value"), headers="headers"
        )

    result = with_interceptors(
        values(spark, b"ab"),
        job,
        [make_header_interceptor("first"), make_header_interceptor("second")],
        [make_header_interceptor("third")],
    ).first()
    assert result.headers == [("first", b"ab"), ("second", b"ab"), ("third", b"ba")]
    assert (
        with_interceptors(values(spark, b"ab"), job).first().msg_value
        == result.msg_value
    )


def test_quarantined_readings_and_dead_letters_preserve_raw_bytes(spark, tmp_path):
    # Synthetic bytes that are not valid UTF-8.
    headers = [("b", b"\xfe"), (None, None), ("a", b"")]
    messages = make_message_df(
        spark, [message(7, b"1\xff", msg_key=b"\xe2\x82", headers=headers)]
    )
    validated = ValidatedReadings(spark, tmp_path)
    validated.add(with_verdict(messages, PRESSURE))
    attributes = [
        (DESTINATION, schemas.INPUT_TOPIC),
        (PARTITION, "0"),
        (OFFSET, "7"),
        (CONSUMER_GROUP, "g"),
    ]
    failed_spans = make_span_df(
        spark, [span(1, 1, kind="CONSUMER", status_code="ERROR", attributes=attributes)]
    )
    for rejected_df in (
        validated.quarantine.read(),
        find_dead_letters(messages, failed_spans),
    ):
        assert rejected_df.select("msg_key", "msg_value", "headers").collect() == [
            (b"\xe2\x82", b"1\xff", headers)
        ]
