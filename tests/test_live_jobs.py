"""Tests for streaming jobs: consumer group changes, late data, deadlines and backfills."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from spanloom import schemas
from spanloom.analytics.live import AlertRule, SpanMetrics, UnconsumedPublishes
from spanloom.functions.times import DAY, HOUR, MINUTE
from spanloom.messaging.cleaning import start_deduplication
from spanloom.messaging.groups import ConsumerGroups
from spanloom.messaging.offsets import compute_backlog
from spanloom.sensors.backfill import MergedOutput
from spanloom.sensors.merge import tag_readings
from spanloom.sensors.metrics import PRESSURE
from spanloom.sensors.monitors import ReadingPairs
from spanloom.sensors.readings import named_readings
from spanloom.sources.consumer import Consumer
from spanloom.sources.dataset import stream_table
from spanloom.sources.folder import Folder
from spanloom.sources.topics import FileTopics, TopicArchive
from spanloom.streaming.runner import Run
from tests.compare import normalize_rows
from tests.samples import (
    START_US,
    timestamp_at,
    make_df,
    message,
    make_message_df,
    assign_receipt_ids,
    span,
    span_id,
    write_dataset,
)

TOPIC = schemas.INPUT_TOPIC


def resume(spark, base_dir, group_policies, messages):
    """Append (offset, send time) messages, then resume the (name, start policy) groups, all joined at time 0."""
    write_dataset(
        base_dir,
        {
            "input_topic": [
                message(offset, b"", ts=timestamp_at(time)) for offset, time in messages
            ]
        },
    )
    rows = [
        {
            "group_name": name,
            "topic": TOPIC,
            "start_policy": policy,
            "joined_ts": timestamp_at(0),
        }
        for name, policy in group_policies
    ]
    subscriptions = make_df(spark, rows, schemas.SUBSCRIPTION_SCHEMA)
    commits = make_df(spark, [], schemas.OFFSET_COMMIT_SCHEMA)
    groups = ConsumerGroups(spark, base_dir / "groups")
    query = groups.resume(
        TopicArchive(spark, base_dir),
        [TOPIC],
        subscriptions,
        commits,
        Run(base_dir / "run"),
    )
    query.awaitTermination()
    return groups, query


def test_new_group_replays_history_without_affecting_existing_groups(spark, tmp_path):
    _, first_query = resume(spark, tmp_path, [("old", "earliest")], [(1, 0), (2, 0)])
    groups, second_query = resume(
        spark, tmp_path, [("old", "earliest"), ("new", "earliest")], [(3, 0)]
    )
    delivered = normalize_rows(
        groups.deliveries.read().select("group_name", "log_offset")
    )
    assert delivered == [
        (name, offset) for name in ("new", "old") for offset in (1, 2, 3)
    ]
    assert normalize_rows(
        groups.positions.read().select("group_name", "next_offset")
    ) == [("new", 4), ("old", 4)]
    assert (second_query.id, second_query.lastProgress.batchId) == (first_query.id, 1)


@pytest.mark.parametrize("direction", [1, -1])
def test_latest_start_policy_is_independent_of_batch_order(spark, tmp_path, direction):
    for batch in [[(0, -1), (1, 0), (2, -1)], [(3, -1), (4, 5)], [(5, -1)]][
        ::direction
    ]:
        groups, _ = resume(spark, tmp_path, [("tail", "latest")], batch)
    assert normalize_rows(groups.deliveries.read().select("log_offset")) == [
        (offset,) for offset in range(1, 6)
    ]


def test_raises_when_source_lacks_required_offsets(spark, tmp_path):
    with pytest.raises(ValueError, match="needs offsets"):
        ConsumerGroups(spark, tmp_path).resume(
            FileTopics(spark, tmp_path), [TOPIC], None, None, Run(tmp_path)
        )
    with pytest.raises(ValueError, match="needs offsets"):
        Consumer("tail", "latest").open(spark, str(tmp_path), tmp_path)


def test_backlog_uses_start_policy_for_groups_without_commits(spark):
    messages = make_message_df(
        spark,
        [
            message(1, b"a", ts=timestamp_at(-1)),
            message(5, b"bc"),
            message(6, None, ts=timestamp_at(-9)),
        ],
    )
    groups = [
        ("all", "earliest", 0),
        ("tail", None, 0),
        ("future", "latest", 1),
        ("busy", "earliest", 0),
    ]
    rows = [
        {
            "group_name": name,
            "topic": TOPIC,
            "start_policy": policy,
            "joined_ts": timestamp_at(joined_us),
        }
        for name, policy, joined_us in groups
    ]
    commit = {
        "group_name": "busy",
        "topic": TOPIC,
        "partition_no": 0,
        "next_offset": 6,
        "commit_ts": timestamp_at(0),
    }
    tables = make_df(spark, rows, schemas.SUBSCRIPTION_SCHEMA), make_df(
        spark, [commit], schemas.OFFSET_COMMIT_SCHEMA
    )
    backlog = compute_backlog(messages, *tables).select(
        "group_name", "next_offset", "unread_messages", "unread_bytes"
    )
    assert normalize_rows(backlog) == [
        ("all", 1, 3, 3),
        ("busy", 6, 1, 0),
        ("future", 7, 0, 0),
        ("tail", 5, 2, 2),
    ]


def test_pairing_distributes_skewed_sensor_name_across_tasks(spark, tmp_path):
    shuffle_session = spark.newSession()
    shuffle_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    shuffle_session.conf.set("spark.sql.adaptive.enabled", False)
    messages = [
        message(i, b"1", headers=[("sensor-name", b"sn-unset")]) for i in range(700)
    ]
    source = TopicArchive(
        shuffle_session,
        write_dataset(
            tmp_path, {"pressure_topic": messages, "temperature_topic": messages}
        ),
    )
    pairs = ReadingPairs(shuffle_session, tmp_path / "pairs")
    streams = (named_readings(source.stream(topic)) for topic in schemas.SENSOR_TOPICS)
    pairs.follow(*streams, Run(tmp_path / "run")).awaitTermination()
    rows_per_file = [
        row["count"]
        for row in pairs.read().groupBy(F.input_file_name()).count().collect()
    ]
    assert sum(rows_per_file) == 700 * 700 and max(rows_per_file) < 0.5 * sum(
        rows_per_file
    )


def test_topic_deduplication_is_idempotent(spark, tmp_path):
    messages = [
        message(1, b"a"),
        message(2, b"a"),
        message(3, b"a", partition_no=1),
        message(4, b""),
        message(5, None),
    ]
    source = TopicArchive(spark, write_dataset(tmp_path, {"input_topic": messages}))
    for name in ("once", "twice"):
        deduplicated = FileTopics(spark, tmp_path / name)
        start_deduplication(
            source, [TOPIC], deduplicated, Run(tmp_path / f"run-{name}")
        ).awaitTermination()
        assert deduplicated.read(TOPIC).count() == 4
        source = deduplicated


def test_span_metrics_deduplicate_by_lowest_receipt_id_regardless_of_lateness(
    spark, tmp_path
):
    metrics = SpanMetrics(spark, tmp_path / "metrics")
    batches = [
        [(1, 0, 1), (1, 0, 9_000), (2, DAY, 10)],
        [(1, MINUTE, 9_000), (3, -DAY, 100)],
    ]
    for batch_no, batch in enumerate(batches):
        rows = assign_receipt_ids(
            [
                span(1, n, arrival_ts=timestamp_at(time), duration_us=duration)
                for n, time, duration in batch
            ],
            10 * batch_no,
        )
        deliveries = stream_table(
            spark, write_dataset(tmp_path, {"spans": rows[::-1]}), "spans"
        )
        metrics.follow(deliveries, Run(tmp_path / "run")).awaitTermination()
    assert normalize_rows(metrics.read().select("span_count", "total_us")) == [(3, 111)]
    state_schema = spark.read.load(str(tmp_path / "run/stream"), "statestore").schema
    assert (
        set(state_schema["key"].dataType.names),
        state_schema["value"].dataType.names,
    ) == (set(schemas.SPAN_KEY), ["count"])


def test_running_stream_flags_unconsumed_publish_only_after_deadline(spark, tmp_path):
    def write_producer_span(span_no, time):
        write_dataset(
            tmp_path,
            {
                "spans": assign_receipt_ids(
                    [span(1, span_no, kind="PRODUCER", arrival_ts=timestamp_at(time))],
                    span_no,
                )
            },
        )

    publishes = UnconsumedPublishes(spark, tmp_path / "publishes")
    write_producer_span(1, 0)
    query = publishes.follow(
        stream_table(spark, tmp_path, "spans"),
        Run(tmp_path / "run", "200 milliseconds"),
    )
    try:
        query.processAllAvailable()
        assert (publishes.unanswered().count(), publishes.overdue().count()) == (1, 0)
        write_producer_span(2, 6 * MINUTE)
        query.processAllAvailable()
        assert normalize_rows(publishes.overdue().select("span_id")) == [(span_id(1),)]
    finally:
        query.stop()


def test_alert_stays_open_until_error_rate_reaches_recovery_threshold(spark):
    counts = [
        (100, 9),
        (100, 10),
        (100, 3),
        (19, 0),
        (20, 10),
        (100, 2),
        (19, 19),
        (100, 5),
        (30, 3),
    ]
    schema = (
        "service_name string, hour_start timestamp, span_count long, error_spans long"
    )
    hourly_metrics = spark.createDataFrame(
        [
            ("feed", timestamp_at(hour * HOUR), *pair)
            for hour, pair in enumerate(counts)
        ],
        schema,
    )
    assert normalize_rows(AlertRule().alerts(hourly_metrics)) == [
        ("feed", START_US + HOUR, START_US + 5 * HOUR, 23, 0.5),
        ("feed", START_US + 8 * HOUR, None, 3, 0.1),
    ]


def test_backfill_idempotently_overwrites_date_range_including_empty_days(
    spark, tmp_path, monkeypatch
):
    def make_daily_messages(*days):
        return make_message_df(
            spark, [message(day, b"1", ts=timestamp_at(day * DAY)) for day in days]
        )

    output = MergedOutput(spark, tmp_path)
    output.add(
        tag_readings(make_daily_messages(0, 1, 2, 3), PRESSURE, clock="ts"), "first"
    )
    start_date = timestamp_at(DAY).date()
    with monkeypatch.context() as patch, pytest.raises(AttributeError, match="rename"):
        patch.delattr(Folder, "rename")
        output.backfill(
            make_daily_messages(1), make_daily_messages(1), start_date, start_date
        )
    assert normalize_rows(output.read().select("run_name")) == [("first",)] * 4
    for _ in range(2):
        output.backfill(
            make_daily_messages(0, 1, 3),
            make_daily_messages(1),
            start_date,
            start_date + timedelta(days=1),
        )
        runs = normalize_rows(output.read().select("record_id", "run_name"))
        assert runs == [(0, "first"), (1, "backfill"), (1, "backfill"), (3, "first")]
