"""Unsupervised anomaly scoring for traces."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanloom.functions.columns import alias_columns
from spanloom.models.timings import (
    LEVELS_PER_E_FOLD,
    MEASURES,
    OPERATION_KEY,
    level,
    compute_span_timings,
    compute_baseline_levels,
)
from spanloom.operators.deliveries import trace_extent_aggregates
from spanloom.plans.joins import lookup_join
from spanloom.plans.percentiles import exact_percentiles
from spanloom.plans.scratch import materialize

QUARTILES = {"low": 25, "middle": 50, "high": 75}

# Interquartile range of a normal distribution, in standard deviations.
IQR_PER_STDDEV = 1.349
MIN_STDDEV = 0.25 * LEVELS_PER_E_FOLD


def compute_anomaly_scores(deliveries: DataFrame) -> DataFrame:
    """Compute each trace's anomaly ``score``: roughly its distance from a typical trace in standard deviations.

    Spans are compared with their own operation's baseline, so inherently slow operations are not penalized.
    The score combines four components: the worst duration, the worst queue wait, the rarest error and the
    span count. Baselines use quartiles because they are robust to the outliers being detected.
    """
    timings = materialize(compute_span_timings(deliveries))
    error_rates = timings.groupBy(*OPERATION_KEY).agg(
        (F.count_if("failed") / F.count("*")).alias("error_rate")
    )
    baselines = materialize(
        compute_baseline_levels(timings, QUARTILES).join(
            error_rates, list(OPERATION_KEY)
        )
    )
    components = {
        name: _positive_z_score(level(f"{name}_us"), F.col(f"usual_{name}")) ** 2
        for name in MEASURES
    }
    components["error"] = F.when(F.col("failed"), -2 * F.log("error_rate")).otherwise(
        0.0
    )
    with_baselines = lookup_join(
        timings, baselines, OPERATION_KEY, "inner", ["trace_id", "span_id"]
    )
    max_components = [
        F.max(component).alias(name) for name, component in components.items()
    ]
    traces = materialize(
        with_baselines.groupBy("trace_id").agg(
            *trace_extent_aggregates(), *max_components
        )
    )

    size_quartiles = exact_percentiles(
        traces.select(level("span_count").alias("level")),
        [],
        "level",
        QUARTILES,
        sums={},
    )
    with_size_baseline = traces.withColumn(
        "usual_size", size_quartiles.select(F.struct(*QUARTILES)).scalar()
    )
    sum_of_squares = sum(
        map(F.col, components),
        _positive_z_score(level("span_count"), F.col("usual_size")) ** 2,
    )
    return with_size_baseline.select(
        "trace_id",
        "span_count",
        "duration_us",
        *alias_columns(score=F.sqrt(sum_of_squares)),
    )


def _positive_z_score(value: Column, quartiles: Column) -> Column:
    """Return a robust z-score based on the median and IQR, or 0 if the value is below the median or null."""
    stddev = F.greatest(
        (quartiles["high"] - quartiles["low"]) / IQR_PER_STDDEV, F.lit(MIN_STDDEV)
    )
    return F.greatest((value - quartiles["middle"]) / stddev, F.lit(0.0))
