"""Tests that evaluate the models on held-out data or on synthetic data with injected patterns."""

import random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from spanloom import schemas
from spanloom.functions.spans import STACKTRACE
from spanloom.functions.times import DAY, HOUR, MINUTE
from spanloom.models import (
    clusters,
    error_templates,
    faults,
    incidents,
    load_forecast,
    queries,
)
from spanloom.sources.dataset import read_table
from tests.compare import assert_same_rows, normalize_rows, run_sql
from tests.samples import (
    START_US,
    timestamp_at,
    generate_edge_case_tables,
    make_df,
    message,
    make_message_df,
    assign_receipt_ids,
    span,
    make_span_df,
    trace_id,
    write_dataset,
)

TRACES_SQL = """
    SELECT trace_id, count(*) AS span_count, max(end_us) - min(start_us) AS duration_us,
        max(s.duration_us) AS longest_us, count(*) FILTER (failed) AS error_spans
    FROM stored_spans s GROUP BY trace_id
"""


@pytest.fixture
def planted_faults(spark, tmp_path) -> tuple[str, dict[str, str]]:
    """Write a dataset of two-span traces with at most one injected fault each, plus unlabelled edge-case traces."""
    rng = random.Random(6)
    rows = []
    fault_by_trace = {}
    for trace in range(1000, 1400):
        fault = fault_by_trace[trace_id(trace)] = rng.choice(
            ["healthy"] * 7 + ["backlog", "slow_consumer", "poison"]
        )
        consumer_fields = {
            "service_name": rng.choice(["merge", "merge", None]),
            "start_us": START_US
            + rng.randrange(1000, 2000) * (500 if fault == "backlog" else 1),
            "duration_us": rng.randrange(100, 200)
            * (300 if fault == "slow_consumer" else 1),
            "status_code": "ERROR" if fault == "poison" else "OK",
        }
        rows += [
            span(trace, 1, kind="PRODUCER"),
            span(trace, 2, 1, kind="CONSUMER", **consumer_fields),
        ]
    labels = [
        {"trace_id": trace, "labelled_ts": timestamp_at(1), "fault": fault}
        for trace, fault in fault_by_trace.items()
    ]
    stale_labels = [
        {**label, "labelled_ts": timestamp_at(0), "fault": "backlog"}
        for label in labels[::2]
    ]
    tables = {
        "spans": assign_receipt_ids(
            rows + rows[::5] + generate_edge_case_tables()["spans"]
        ),
        "trace_labels": labels * 2 + stale_labels,
    }
    return write_dataset(tmp_path, tables), fault_by_trace


def test_classifies_injected_faults_on_held_out_traces(spark, planted_faults):
    dataset, fault_by_trace = planted_faults
    held_out = (
        queries.classify_trace_faults(spark, dataset)
        .where("held_out AND known_fault IS NOT NULL")
        .collect()
    )
    assert len(held_out) == 100 and all(
        row.predicted_fault == fault_by_trace[row.trace_id] for row in held_out
    )


def test_injected_faults_score_above_every_healthy_trace(spark, planted_faults):
    dataset, fault_by_trace = planted_faults
    scores = {
        row.trace_id: row.score
        for row in queries.score_trace_anomalies(spark, dataset).collect()
    }
    healthy_scores = [
        scores[trace] for trace, fault in fault_by_trace.items() if fault == "healthy"
    ]
    faulty_scores = [
        scores[trace] for trace, fault in fault_by_trace.items() if fault != "healthy"
    ]
    assert np.isfinite(list(scores.values())).all() and max(healthy_scores) < min(
        faulty_scores
    )


def test_classifier_meets_held_out_recall_threshold_without_label_leakage(
    spark, data_dir, tmp_path
):
    classified = queries.classify_trace_faults(spark, data_dir)
    known_faults_sql = """
        SELECT trace_id, trace_id[-1] < '4' AS held_out, first(fault ORDER BY labelled_ts DESC, fault) AS known_fault
        FROM (SELECT DISTINCT trace_id FROM spans) LEFT JOIN trace_labels USING (trace_id) GROUP BY trace_id
    """
    assert_same_rows(
        classified.drop("predicted_fault"), run_sql(data_dir, known_faults_sql)
    )
    held_out = classified.where("held_out").dropna().toPandas()
    assert len(held_out) >= 100
    assert (held_out.known_fault == held_out.predicted_fault).groupby(
        held_out.known_fault
    ).mean().mean() >= 0.65

    deliveries = read_table(spark, data_dir, "spans")
    labels = read_table(spark, data_dir, "trace_labels")
    relabelled = labels.withColumn(
        "fault", F.when(faults.is_held_out(), "gremlins").otherwise(F.col("fault"))
    )
    faults.classify_faults(
        deliveries.repartition(3), relabelled, str(tmp_path / "model")
    )
    saved_model_predictions = faults.predict(
        PipelineModel.load(str(tmp_path / "model")),
        faults.build_trace_features(deliveries),
    )
    assert_same_rows(
        saved_model_predictions, classified.select("trace_id", "predicted_fault")
    )


@pytest.mark.parametrize(("labelled", "predicted"), [(1, None), (5, "backlog")])
def test_classifier_handles_zero_or_one_training_label(
    spark, tmp_path, labelled, predicted
):
    label = {
        "trace_id": trace_id(labelled),
        "labelled_ts": timestamp_at(0),
        "fault": "backlog",
    }
    deliveries = make_span_df(spark, [span(1, 1), span(5, 1)])
    labels = make_df(spark, [label], schemas.TRACE_LABEL_SCHEMA)
    classified = faults.classify_faults(deliveries, labels, str(tmp_path / "model"))
    assert normalize_rows(classified.select("predicted_fault")) == [(predicted,)] * 2


def test_faulty_traces_score_higher_than_healthy_ones(spark, data_dir):
    scores = queries.score_trace_anomalies(spark, data_dir).toArrow()
    assert_same_rows(
        scores.drop_columns("score"), run_sql(data_dir, TRACES_SQL).select([0, 1, 2])
    )
    consistent_labels_sql = "SELECT trace_id, min(fault) AS fault FROM trace_labels GROUP BY ALL HAVING min(fault) = max(fault)"
    labelled = scores.to_pandas().merge(
        run_sql(data_dir, consistent_labels_sql).to_pandas()
    )
    healthy_scores, faulty_scores = (
        labelled.score[(labelled.fault == "healthy") == is_healthy].to_numpy()
        for is_healthy in (True, False)
    )
    assert np.isfinite(scores["score"]).all()
    assert (np.sign(faulty_scores[:, None] - healthy_scores) + 1).mean() / 2 >= 0.75
    assert normalize_rows(
        queries.score_trace_anomalies(spark, data_dir)
    ) == normalize_rows(scores)


def test_clusters_are_compact_converged_and_deterministic(spark, dataset):
    result = queries.cluster_traces(spark, dataset).toArrow()
    assert_same_rows(result.drop_columns("cluster_no"), run_sql(dataset, TRACES_SQL))
    traces = result.to_pandas()
    log_features = np.log1p(traces[list(clusters.MEASURES)].clip(lower=0))
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(traces.cluster_no).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert set(centroids.index) <= set(range(8))
    assert (
        centroids.index[squared_distances.argmin(axis=1)] == traces.cluster_no
    ).mean() >= 0.95
    assert (
        (points - centroids.loc[traces.cluster_no].to_numpy()) ** 2
    ).sum().sum() <= 0.4 * (points**2).sum().sum()
    assert_same_rows(
        clusters.cluster_by_behaviour(
            read_table(spark, dataset, "spans").repartition(3)
        ),
        result,
    )


def test_identical_traces_share_one_cluster(spark):
    clustered = clusters.cluster_by_behaviour(
        make_span_df(spark, [span(trace, 1) for trace in (1, 2, 3)])
    )
    assert normalize_rows(clustered.select("cluster_no")) == [(0,)] * 3


def test_forecast_error_is_comparable_to_hourly_mean_baseline(spark, dataset):
    forecast = queries.forecast_topic_load(spark, dataset).toArrow().to_pandas()
    messages = run_sql(dataset, "SELECT topic, ts FROM all_messages").to_pandas()
    day = messages.ts.dt.floor("D")
    topic_hours = list(
        zip(forecast.topic, forecast.hour_start.dt.tz_convert("UTC").dt.hour)
    )

    def count_by_topic_hour(pdf):
        return (
            pdf.groupby([pdf.topic, pdf.ts.dt.hour])
            .size()
            .reindex(topic_hours, fill_value=0)
            .to_numpy()
        )

    actual = count_by_topic_hour(messages[day == day.max()])
    baseline = (
        count_by_topic_hour(messages[day < day.max()]) / (day.max() - day.min()).days
    )
    assert len(set(topic_hours)) == len(topic_hours) == 72
    assert (forecast.actual == actual).all() and (forecast.forecast >= 0).all()
    assert abs(forecast.forecast - actual).sum() <= 1.3 * abs(baseline - actual).sum()


def test_constant_daily_profile_is_forecast_exactly_regardless_of_held_out_day(spark):
    times = [day * DAY + hour * HOUR for day in range(3) for hour in (3, 3, 17)] + [
        3 * DAY + 9 * HOUR
    ] * 20
    rows = [message(i, b"", ts=timestamp_at(time)) for i, time in enumerate(times)]
    messages = make_message_df(
        spark, [*rows, message(0, b"", "new-topic", ts=timestamp_at(3 * DAY))]
    )
    expected = [
        ("input-topic", START_US + 3 * DAY + hour * HOUR, count)
        for hour, count in ((3, 2.0), (17, 1.0))
    ]
    assert (
        normalize_rows(
            load_forecast.backtest_last_day(messages)
            .where("forecast > 0")
            .drop("actual")
        )
        == expected
    )
    assert (
        normalize_rows(
            load_forecast.forecast_next_day(make_message_df(spark, rows[:9])).where(
                "forecast > 0"
            )
        )
        == expected
    )


def test_templates_mask_numbers_and_learned_variable_tokens(spark):
    # Synthetic error messages and stack traces.
    texts = [
        f"table {name} is locked by job {n}"
        for n, name in enumerate(["oak", "elm", "fir", "ash", "yew", "box"])
    ]
    texts += [
        f"lease {code} expired at 10.0.0.{n}:80"
        for n, code in enumerate(["0c7f", "9e", "77", "a1", "beef"])
    ]
    texts += ["quota used up", "disk is full", None]
    rows = [
        span(1, n, status_code="ERROR", status_message=text)
        for n, text in enumerate(texts, 1)
    ]
    stacks = [
        [(STACKTRACE, f"Overflow\n  in step_2 (job.src:{line})")] for line in (10, 99)
    ]
    rows += [
        span(2, n, status_code="ERROR", attributes=stack)
        for n, stack in enumerate(stacks, 1)
    ]
    templates = error_templates.summarize_failures_by_template(
        make_span_df(spark, [*rows, rows[0], span(3, 1, status_message="fine")])
    )
    assert {
        row.template: (row.failures, row.stack_kinds, row.stack_template)
        for row in templates.collect()
    } == {
        "table <*> is locked by job <*>": (6, 0, None),
        "lease <*> expired at <*>": (5, 0, None),
        "quota used up": (1, 0, None),
        "disk is full": (1, 0, None),
        "<no message>": (1, 0, None),
        "Overflow": (2, 1, "Overflow\n  in step_2 (job.src:<*>)"),
    }


def test_templates_count_each_failure_once_and_have_low_cardinality(spark, dataset):
    templates = queries.mine_error_templates(spark, dataset)
    failures_sql = "SELECT service AS service_name, count(*) AS failures FROM stored_spans WHERE failed GROUP BY service"
    assert_same_rows(
        templates.groupBy("service_name").agg(F.sum("failures").alias("failures")),
        run_sql(dataset, failures_sql),
    )
    assert (
        templates.where("example_message <> ''").select("template").distinct().count()
        <= 12
    )


def test_detects_injected_incidents_and_their_root_causes(spark):
    rng, rows = random.Random(5), []
    for i in range(6000):
        time = i * MINUTE // 2
        instance = rng.choice("abc")
        region = rng.choice(["north", "south"])
        is_failing = 5 * HOUR <= time < 6 * HOUR and instance == "b"
        is_slow = 30 * HOUR <= time < 32 * HOUR and region == "south"
        columns = {
            "start_us": START_US + time,
            "duration_us": rng.randrange(900, 1500) * (20 if is_slow else 1),
            "status_code": "ERROR" if is_failing or rng.random() < 0.01 else "OK",
            "attributes": [("region", region), ("request", str(i))],
        }
        rows.append(span(i, 1, instance_name=instance, **columns))
    edge_case_fields = {
        "service_name": None,
        "duration_us": -5,
        "attributes": [(None, "x"), ("region", None)],
    }
    rows += [
        span(7000, 1, 1, start_us=START_US + 5 * HOUR, **edge_case_fields),
        *[span(7001, 1, status_code="ERROR")] * 50,
    ]
    top_causes = incidents.rank_causes(make_span_df(spark, rows)).where(
        "cause_rank = 1"
    )
    assert normalize_rows(
        top_causes.select(
            "signal", "incident_start", "incident_end", "factor", "factor_value"
        )
    ) == [
        ("errors", START_US + 5 * HOUR, START_US + 6 * HOUR, "instance", "b"),
        ("latency", START_US + 30 * HOUR, START_US + 32 * HOUR, "region", "south"),
    ]


def test_adjacent_or_overlapping_outages_get_separate_causes(spark):
    outages = {
        "big": (5, 7),
        "small": (7, 8),
        "overlapping": (6, 8),
        "left": (20, 22),
        "right": (21, 23),
    }
    rows = []
    for name, (start_hour, end_hour) in outages.items():
        for time in range(0, 40 * HOUR, MINUTE // 2 if name == "big" else MINUTE):
            broker = "ab"[time // MINUTE % 2]
            is_down = start_hour * HOUR <= time < end_hour * HOUR and (
                name not in ("left", "right") or broker == "a"
            )
            columns = {
                "status_code": "ERROR" if is_down else "OK",
                "attributes": [("broker", broker), ("zone", "z")],
            }
            rows.append(
                span(
                    len(rows), 1, service_name=name, start_us=START_US + time, **columns
                )
            )
    causes = incidents.rank_causes(make_span_df(spark, rows)).collect()

    top_causes = {row.service_name: row for row in causes if row.cause_rank == 1}
    assert {
        name: (row.factor_value, row.affected_spans) for name, row in top_causes.items()
    } == {
        "big": ("big", 240),
        "small": ("small", 60),
        "overlapping": ("overlapping", 120),
        "left": ("a", 60),
        "right": ("a", 60),
    }
    assert {row.factor for row in causes} == {"service", "broker"}
    assert (
        top_causes["left"].outage_id == top_causes["right"].outage_id
        and len({row.outage_id for row in causes}) == 4
    )


def test_detects_incidents_for_every_signal_in_real_traffic(spark, data_dir):
    causes = queries.rank_incident_causes(spark, data_dir).collect()
    assert {row.signal for row in causes} == {"errors", "latency", "queue_wait"}
    assert all(
        row.expected_spans < row.affected_spans <= row.span_count for row in causes
    )
