"""Fault classification for traces, trained on labels from on-call staff."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanloom.functions.columns import alias_columns
from spanloom.functions.spans import end_us
from spanloom.models.timings import clamped_log1p, compute_span_timings
from spanloom.plans.scratch import cached, materialize

SEED = 7
EXAMPLES_PER_PARTITION = 500_000
HOLDOUT_DIGITS = ("0", "1", "2", "3")


def build_trace_features(deliveries: DataFrame) -> DataFrame:
    """Build log-scaled trace features: span count, duration, max queue wait, and max duration and errors per role."""
    kind = F.col("kind")
    roles = {
        "send": kind == "PRODUCER",
        "consume": kind == "CONSUMER",
        "call": ~kind.isin("PRODUCER", "CONSUMER"),
    }
    measures = {
        "spans": F.count("*"),
        "length": F.max(end_us()) - F.min("start_us"),
        "wait": F.max("wait_us"),
    }
    for role, has_role in roles.items():
        measures[f"slowest_{role}"] = F.max(F.when(has_role, F.col("duration_us")))
        measures[f"failed_{role}"] = F.count_if(has_role & F.col("failed"))
    features = [
        clamped_log1p(measure).alias(name) for name, measure in measures.items()
    ]
    return compute_span_timings(deliveries).groupBy("trace_id").agg(*features)


def get_latest_fault_labels(labels: DataFrame) -> DataFrame:
    """Return the latest label per labelled trace as ``known_fault``, breaking ties by ascending fault name."""
    sort_key = F.struct(
        *alias_columns(earliness=-F.unix_micros("labelled_ts"), fault=F.col("fault"))
    )
    return labels.groupBy("trace_id").agg(F.min(sort_key)["fault"].alias("known_fault"))


def is_held_out() -> Column:
    """Return whether a trace is in the 25% holdout set reserved for model evaluation."""
    return F.right("trace_id", F.lit(1)).isin(*HOLDOUT_DIGITS)


def train(features: DataFrame, labels: DataFrame) -> PipelineModel | None:
    """Fit a random forest that adds ``predicted_fault`` to ``build_trace_features`` rows.

    Class weights are balanced so that rare faults are recalled as well as common ones.
    Returns None if there are no training examples.
    """
    with cached(features.join(labels, "trace_id")) as examples:
        class_counts = dict(sorted(examples.groupBy("known_fault").count().collect()))
        if not class_counts:
            return None
        num_examples = sum(class_counts.values())
        label_index = (
            F.array_position(F.lit(list(class_counts)), F.col("known_fault")) - 1
        ).cast("int")
        label_metadata = {
            "ml_attr": {"type": "nominal", "num_vals": max(2, len(class_counts))}
        }
        weight = F.lit(
            [
                num_examples / (len(class_counts) * count)
                for count in class_counts.values()
            ]
        )[label_index]
        weighted = examples.select(
            "*",
            label_index.cast("double").alias("label", metadata=label_metadata),
            weight.alias("weight"),
        )
        # The random forest samples per partition, so fixed partitioning and row order make training reproducible.
        num_partitions = math.ceil(num_examples / EXAMPLES_PER_PARTITION)
        repartitioned = weighted.repartition(
            num_partitions, "trace_id"
        ).sortWithinPartitions("trace_id")
        stages = [
            VectorAssembler(
                inputCols=[name for name in features.columns if name != "trace_id"],
                outputCol="features",
            ),
            RandomForestClassifier(
                weightCol="weight",
                numTrees=24,
                maxDepth=7,
                minInstancesPerNode=2,
                seed=SEED,
            ),
            IndexToString(
                inputCol="prediction",
                outputCol="predicted_fault",
                labels=list(class_counts),
            ),
        ]
        return Pipeline(stages=stages).fit(repartitioned)


def predict(model: PipelineModel | None, features: DataFrame) -> DataFrame:
    """Return each trace's ``predicted_fault``, which is null if ``model`` is None."""
    if model is None:
        return features.select(
            "trace_id", F.lit(None).cast("string").alias("predicted_fault")
        )
    return model.transform(features).select("trace_id", "predicted_fault")


def classify_faults(
    deliveries: DataFrame, labels: DataFrame, model_path: str
) -> DataFrame:
    """Train on the labelled traces that are not held out, save the model, and classify every trace.

    ``model_path`` must not already exist. Use ``PipelineModel.load`` to reload the model for ``predict``.
    """
    features = materialize(build_trace_features(deliveries))
    latest_labels = get_latest_fault_labels(labels)
    model = train(features, latest_labels.filter(~is_held_out()))
    if model is not None:
        model.save(model_path)
    classified = predict(model, features).join(latest_labels, "trace_id", "left")
    return classified.select(
        "trace_id", is_held_out().alias("held_out"), "known_fault", "predicted_fault"
    )
