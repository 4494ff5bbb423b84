"""Entry points that train each model on a dataset and apply it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spanloom.models import (
    anomalies,
    clusters,
    costs,
    error_templates,
    faults,
    incidents,
    load_forecast,
)
from spanloom.plans.scratch import scratch_path
from spanloom.sources.dataset import read_table
from spanloom.sources.topics import TopicArchive, read_topics


def fit_span_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each messaging operation's fixed cost and cost per payload byte."""
    return costs.fit_cost_model(read_table(spark, data_dir, "spans"))


def classify_trace_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and labelled fault for each trace. The model is saved to a scratch directory."""
    deliveries = read_table(spark, data_dir, "spans")
    labels = read_table(spark, data_dir, "trace_labels")
    return faults.classify_faults(
        deliveries, labels, scratch_path(spark, "fault-model")
    )


def score_trace_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each trace from its timing, size and errors."""
    return anomalies.compute_anomaly_scores(read_table(spark, data_dir, "spans"))


def cluster_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each trace to one of eight behaviour clusters."""
    return clusters.cluster_by_behaviour(read_table(spark, data_dir, "spans"))


def forecast_topic_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's actual hourly load and day-ahead forecast for the latest date."""
    return load_forecast.backtest_last_day(read_topics(TopicArchive(spark, data_dir)))


def mine_error_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures by service and error message template."""
    return error_templates.summarize_failures_by_template(
        read_table(spark, data_dir, "spans")
    )


def rank_incident_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect error, latency and queue wait incidents per service and rank the five likeliest causes of each."""
    return incidents.rank_causes(read_table(spark, data_dir, "spans"))
