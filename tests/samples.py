"""Test data builders. All data is synthetic, including the corrupted bytes and payloads."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spanloom import schemas
from spanloom.functions import spans as keys
from spanloom.functions.times import DAY, HOUR, MINUTE, SECOND
from spanloom.sources.dataset import table_path
from spanloom.sources.topics import with_log_position_id

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
START_US = 20_000 * DAY


def timestamp_at(offset_us: int) -> datetime:
    """Return the timestamp ``offset_us`` after ``START_US``, the midnight base time of all sample data."""
    return EPOCH + timedelta(microseconds=START_US + offset_us)


def trace_id(number: int) -> str:
    return f"{number:032x}"


def span_id(number: int | None) -> str | None:
    return None if number is None else f"{number:016x}"


def traceparent(trace: int, span_number: int) -> tuple[str, bytes]:
    return "traceparent", f"00-{trace_id(trace)}-{span_id(span_number)}-01".encode()


def span(
    trace: int, span_number: int, parent: int | None = None, **overrides: object
) -> dict:
    """Build a span table row. Use ``assign_receipt_ids`` to add its receipt ID."""
    ids = {
        "trace_id": trace_id(trace),
        "span_id": span_id(span_number),
        "parent_span_id": span_id(parent),
    }
    defaults = {
        "service_name": "feed",
        "span_name": "work",
        "kind": "INTERNAL",
        "status_code": "UNSET",
    }
    return {
        **ids,
        **defaults,
        "start_us": START_US,
        "duration_us": 10,
        "arrival_ts": timestamp_at(0),
        **overrides,
    }


def assign_receipt_ids(spans: list[dict], first_receipt_id: int = 0) -> list[dict]:
    return [
        {**row, "receipt_id": receipt_id}
        for receipt_id, row in enumerate(spans, first_receipt_id)
    ]


def message(
    offset: int,
    value: bytes | None,
    topic: str = schemas.INPUT_TOPIC,
    **overrides: object,
) -> dict:
    log_position = {
        "record_id": offset,
        "topic": topic,
        "partition_no": 0,
        "log_offset": offset,
    }
    return {**log_position, "ts": timestamp_at(0), "msg_value": value, **overrides}


def make_otlp_span(trace: int = 1, span_number: int = 1, **fields: object) -> dict:
    timestamps = {
        "startTimeUnixNano": str(START_US * 1000),
        "endTimeUnixNano": str(START_US * 1000 + 5000),
    }
    return {
        "traceId": trace_id(trace),
        "spanId": span_id(span_number),
        **timestamps,
        **fields,
    }


def payload(*spans: object, **resource_span_fields: object) -> str:
    return json.dumps(
        {
            "resourceSpans": [
                {"scopeSpans": [{"spans": list(spans)}], **resource_span_fields}
            ]
        }
    )


def request(request_id: int, text: str | None, received_us: int = 0) -> dict:
    return {
        "request_id": request_id,
        "received_ts": timestamp_at(received_us),
        "protocol": "http",
        "payload": text,
    }


def make_arrow_table(rows: list[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def make_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_span_df(
    spark: SparkSession, spans: list[dict], first_receipt_id: int = 0
) -> DataFrame:
    return make_df(
        spark, assign_receipt_ids(spans, first_receipt_id), schemas.SPAN_SCHEMA
    )


def make_message_df(spark: SparkSession, messages: list[dict]) -> DataFrame:
    return with_log_position_id(make_df(spark, messages, schemas.MESSAGE_SCHEMA))


def write_dataset(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Atomically add one Parquet file to each table, so a running stream never sees a partial file."""
    for name, rows in tables.items():
        path = Path(table_path(str(data_dir), name))
        path.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(rows, schemas.TABLE_SCHEMAS[name]), path / "_unfinished"
        )
        (path / "_unfinished").rename(path / f"{len(list(path.iterdir()))}.parquet")
    return str(data_dir)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate all tables with low cardinality, so ties, duplicates, nulls and boundary values are common."""
    rng = random.Random(seed)
    topics = {
        topic.replace("-", "_"): _generate_messages(rng, topic)
        for topic in schemas.SOURCE_TOPICS
    }
    lookup_inputs = [
        "1",
        " 2 ",
        "0003",
        "A",
        "4",
        "5",
        trace_id(6),
        "1",
        "fffff",
        "",
        None,
        "xyz",
        "7\n",
        "1" * 33,
    ]
    return {
        **topics,
        "sensor_ticks": _generate_ticks(rng),
        "topic_subscriptions": _generate_subscriptions(),
        "offset_commits": _generate_commits(rng),
        "span_requests": _requests(rng),
        "spans": _spans(rng),
        "saved_searches": _generate_searches(rng),
        "trace_lookups": [
            {"lookup_id": n, "asked_ts": timestamp_at(n), "trace_text": text}
            for n, text in enumerate(lookup_inputs)
        ],
        "trace_labels": [
            {
                "trace_id": trace_id(rng.randrange(70)),
                "labelled_ts": timestamp_at(rng.randrange(2)),
                "fault": fault,
            }
            for fault in rng.choices(["healthy", "backlog", "poison_message"], k=60)
        ],
    }


def _random_time_us(rng: random.Random) -> int:
    burst_start_us = rng.choice([0, 0, HOUR - 20 * SECOND, DAY - 30 * SECOND, 3 * DAY])
    return (
        burst_start_us
        + rng.choice([0, 1, 2, 10, 11, 20, 30, 40, 60, 61, 70, 300]) * SECOND
        + rng.choice([0, 0, 0, 1, 999])
    )


def _generate_messages(rng: random.Random, topic: str) -> list[dict]:
    numeric_values = [
        b"900",
        b"901",
        b"902",
        b"903",
        b"1199",
        b"1200",
        b"20",
        b"34",
        b"-5",
        b"007",
        b"999999999",
    ]
    edge_case_values = [
        None,
        b"",
        b" 25",
        b"25\n",
        b"2.5",
        b"+5",
        b"1234567890",
        b"1||2|",
        b"100%",
        "straße ﬁ".encode(),
    ]
    encoding_edge_cases = [
        b"1\xff2",
        b"\xe2\x82",
        b"\xed\xa0\x80",
        b"\xf0\x9f\x98",
        "٣".encode(),
    ]
    extra_headers = [
        traceparent(1, 1),
        traceparent(2, 900),
        traceparent(0, 1),
        traceparent(1, 0),
        ("traceparent", None),
    ]
    extra_headers += [
        ("Traceparent", traceparent(1, 2)[1]),
        ("traceparent", traceparent(10, 11)[1].upper()),
        (None, b"x"),
    ]
    extra_headers += [
        ("traceparent", traceparent(1, 1)[1] + b"\n"),
        ("sensor-name", None),
    ]
    rows, offsets = [], {0: 0, 1: 2**31 - 20}
    for record_id in range(150):
        sensor_header = ("sensor-name", rng.choice([b"a"] * 8 + [b"A", b"\xff"]))
        new_content = {
            "partition_no": rng.choice([0, 0, 1]),
            "ts": timestamp_at(_random_time_us(rng)),
            "msg_key": rng.choice(
                [None, b"", b"k", b"k", b"K", b" k", b"\xfe", b"k%d" % record_id]
            ),
            "msg_value": rng.choice(
                numeric_values * 5 + edge_case_values + encoding_edge_cases
            ),
            "headers": rng.choice(
                [None, []]
                + [[sensor_header, *rng.choices(extra_headers, k=rng.randrange(3))]]
                * 18
            ),
        }
        content = rng.choice(rows) if rows and rng.random() < 0.1 else new_content
        offsets[content["partition_no"]] += rng.choice([1, 1, 1, 3])
        rows.append(
            {
                **content,
                "record_id": record_id,
                "topic": topic,
                "log_offset": offsets[content["partition_no"]],
            }
        )
    return rows


def _generate_ticks(rng: random.Random) -> list[dict]:
    ticks = [
        {
            "tick_id": tick_id,
            "sensor_name": rng.choice(["a", "a", "A", "señal", "", None]),
            "ts": timestamp_at(_random_time_us(rng)),
            "pressure": rng.choice([900, 1199, -1, 2**31 - 1, None]),
            "temperature": rng.choice([20, 34, None]),
        }
        for tick_id in range(90)
    ]
    for tick_id in range(90, 170):
        offset_us = (tick_id - 90) // 2 * 10 * SECOND + (tick_id >= 140)
        readings = {
            "pressure": None if tick_id % 9 == 0 else 900 + (tick_id >= 107),
            "temperature": 20 + tick_id // 104,
        }
        ticks.append(
            {
                "tick_id": tick_id,
                "sensor_name": "steady",
                "ts": timestamp_at(offset_us),
                **readings,
            }
        )
    return ticks + rng.choices(ticks, k=8) + ticks[95:100]


def _generate_subscriptions() -> list[dict]:
    groups = [
        ("early", "earliest", True),
        ("late", None, True),
        ("odd", "Earliest", False),
        ("new", "latest", True),
    ]
    return [
        {
            "group_name": name,
            "topic": topic,
            "start_policy": policy,
            "joined_ts": timestamp_at(day * DAY),
            "traced": traced,
        }
        for day, (name, policy, traced) in enumerate(groups, 1)
        for topic in (schemas.INPUT_TOPIC, schemas.PRESSURE_TOPIC, "silent-topic")
    ]


def _generate_commits(rng: random.Random) -> list[dict]:
    commits = [
        {
            "group_name": rng.choice(["early", "late", "unsubscribed"]),
            "topic": rng.choice([schemas.INPUT_TOPIC] * 4 + ["silent-topic"]),
            "partition_no": rng.choice([0, 0, 0, 1, 7]),
            "next_offset": rng.choice([0, 0, 0, 2**31 - 20]) + rng.randrange(0, 160, 4),
            "commit_ts": timestamp_at(_random_time_us(rng) - rng.choice([0, SECOND])),
        }
        for _ in range(90)
    ]
    return commits + rng.choices(commits, k=10)


def _links(rng: random.Random) -> list[tuple[int, int, int | None]]:
    """Generate (trace, span, parent) tuples for an oversized trace, a chain, cycles with descendants and small random traces."""
    links = [
        (1, span_number, rng.choice([1, 1, None, 999, rng.randrange(1, span_number)]))
        for span_number in range(2, 120)
    ]
    links += [
        (1, 1, None),
        *((2, span_number, span_number - 1) for span_number in range(1, 21)),
    ]
    links += [
        (3, 1, 3),
        (3, 2, 1),
        (3, 3, 2),
        *((3, span_number, span_number - 2) for span_number in range(4, 12)),
        (3, 12, None),
    ]
    links += [(4, 1, 1), (4, 2, 1), (4, 3, 2)]
    for trace in range(5, 65):
        span_count = rng.randrange(1, 7)
        for span_number in range(1, span_count + 1):
            links.append(
                (
                    trace,
                    span_number,
                    rng.choice(
                        [span_number - 1 or None] * 5
                        + [None, rng.randrange(1, span_count + 2)]
                    ),
                )
            )
    return links


def _generate_attributes(rng: random.Random) -> list[tuple] | None:
    values_by_key = {
        keys.DESTINATION: [schemas.INPUT_TOPIC] * 4 + [schemas.PRESSURE_TOPIC],
        keys.PARTITION: ["0", "0", "0", "00"],
        keys.OFFSET: [str(offset) for offset in range(60)],
        keys.CONSUMER_GROUP: ["early", "early", "late"],
        keys.BODY_SIZE: ["4", "10", "250", "-1", "1e3", "1234567890"],
        keys.MESSAGE_KEY: ["", "k", "K", "é", "\U0001f600", "￿"],
        None: ["nameless"],
    }
    entries = [
        (key, rng.choice(values_by_key[key]))
        for key in [*values_by_key, rng.choice(list(values_by_key))]
    ]
    return rng.choice(
        [None, [], entries[2:], [*entries, (rng.choice(list(values_by_key)), None)]]
        + [entries] * 3
    )


def _spans(rng: random.Random) -> list[dict]:
    def make_delivery(trace: int, span_number: int, parent: int | None) -> dict:
        hour = rng.randrange(5) if trace == 1 else trace % 5
        delay_us = rng.choice(
            [0, 0, SECOND, 10 * SECOND, 20 * SECOND + 1, 5 * MINUTE, 10 * MINUTE + 1]
        )
        arrival_us = hour * HOUR + delay_us + (2 * DAY if rng.random() < 0.03 else 0)
        return span(
            trace,
            span_number,
            parent,
            service_name=rng.choice(
                ["feed"] * 8
                + ["merge", "Feed", " feed", 'a"b\n', "unknown_service", None]
            ),
            service_version=rng.choice(["1.10", "1.9", None]),
            instance_name=rng.choice(["one", "two", "three", None]),
            span_name=rng.choice(
                ["output-topic publish", "output-topic publish", "a > b", "", "*"]
            ),
            kind=rng.choice(["PRODUCER", "CONSUMER"] * 3 + ["SERVER", "UNSPECIFIED"]),
            start_us=START_US
            + hour * HOUR
            + rng.choice([-HOUR, -SECOND, -1, 0, 0, 1, 4, SECOND, 25 * SECOND]),
            duration_us=rng.choice(
                [-3, 0, 1, 2, 3, 4, 5, 1024, 1025, SECOND, 5 * SECOND, 2 * HOUR]
            ),
            status_code=(
                "ERROR"
                if rng.random() < [0.3, 0.06, 0, 0.4, 0.05][hour]
                else rng.choice(["OK", "UNSET"])
            ),
            status_message=rng.choice([None, "", "timed out after 5 ms", "Refused"]),
            arrival_ts=timestamp_at(arrival_us),
            attributes=_generate_attributes(rng),
        )

    links = _links(rng)
    deliveries = [
        make_delivery(*link)
        for link in links + rng.choices(links, k=40) + [links[0]] * 15
    ]
    return assign_receipt_ids(rng.sample(deliveries, len(deliveries)))


def _generate_searches(rng: random.Random) -> list[dict]:
    return [
        {
            "search_id": search_id,
            "service_name": rng.choice(
                [None, None, None, "feed", "Feed", "unknown_service"]
            ),
            "span_name": rng.choice([None, None, None, "", "*"]),
            "attr_key": rng.choice([None, keys.MESSAGE_KEY]),
            "attr_value": rng.choice([None, None, "", "k"]),
            "min_duration_us": rng.choice([None, None, 0, 5 * SECOND]),
            "from_ts": rng.choice([None, None, timestamp_at(HOUR)]),
            "to_ts": rng.choice([None, None, timestamp_at(0), timestamp_at(3 * HOUR)]),
            "max_results": rng.choice([-1, 0, 1, 5, 5, 500]),
        }
        for search_id in range(40)
    ]


def _requests(rng: random.Random) -> list[dict]:
    attribute_values = [
        {"stringValue": ""},
        {"stringValue": "é\n"},
        {"intValue": "-7"},
        {"intValue": 2**62 + 1},
        {},
        None,
    ]
    attribute_values += [
        {"doubleValue": 0.1},
        {"doubleValue": 2},
        {"boolValue": False},
        {"arrayValue": {"values": []}},
    ]
    edge_cases = [
        {"traceId": "0" * 32},
        {"traceId": "abc"},
        {"traceId": "AB" * 16},
        {"spanId": None},
        {"name": None},
    ]
    edge_cases += [
        {"parentSpanId": ""},
        {"parentSpanId": "CD" * 8},
        {"kind": 9},
        {"kind": -1},
        {"kind": "server"},
    ]
    edge_cases += [
        {"endTimeUnixNano": end_time}
        for end_time in (0, "-1", "soon", 1.5, str(2**63), START_US * 1000 + 1999)
    ]
    edge_cases += [
        {"status": "bad"},
        {"attributes": "none"},
        {"extra": {"spans": 1}},
        {"status": {"code": 2}},
    ]

    def generate_payload() -> str:
        spans = []
        for _ in range(rng.randrange(4)):
            attributes = [
                {"key": rng.choice("ab"), "value": rng.choice(attribute_values)}
                for _ in range(rng.randrange(3))
            ]
            defaults = {
                "name": rng.choice("xyz"),
                "kind": rng.randrange(6),
                "attributes": attributes,
            }
            fields = {**defaults, **rng.choice([{}] * 10 + edge_cases)}
            spans.append(
                make_otlp_span(
                    rng.choice([1, 2, 100, 101]), rng.randrange(1, 6), **fields
                )
            )
        resource_attributes = [
            {"key": "service.name", "value": rng.choice(attribute_values[:3])}
            for _ in range(rng.randrange(3))
        ]
        return payload(
            *spans,
            resource=rng.choice([None, 5] + [{"attributes": resource_attributes}] * 5),
        )

    valid_payload = payload(make_otlp_span())
    payloads = [None, "", "17", "null", "[]", "{}", "{} x", "{},{}"]
    payloads += [
        valid_payload[:-3],
        valid_payload + valid_payload,
        f"[{valid_payload}]",
        f"\n{valid_payload} ",
    ]
    payloads += [
        '{"resourceSpans":null}',
        '{"resourceSpans":{}}',
        '{"resourceSpans":[null]}',
        "{'resourceSpans':[]}",
    ]
    payloads += [
        '{"resourceSpans":[{"scopeSpans":""}]}',
        payload(make_otlp_span(), 3),
        payload(make_otlp_span(), None),
        payload({}),
    ]
    payloads += [generate_payload() for _ in range(80)]
    return [
        request(request_id, text, _random_time_us(rng))
        for request_id, text in enumerate(rng.sample(payloads, len(payloads)))
    ]
