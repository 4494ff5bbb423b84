"""Linear cost model for messaging operations: a fixed overhead plus a cost per payload byte."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanloom.functions.columns import alias_columns
from spanloom.functions.spans import BODY_SIZE, attribute, service
from spanloom.models.timings import OPERATION_KEY
from spanloom.operators.deliveries import deduplicate_spans
from spanloom.plans.joins import lookup_join
from spanloom.plans.scratch import materialize


def fit_cost_model(deliveries: DataFrame) -> DataFrame:
    """Fit a least-squares regression of duration on payload size for each operation with at least two distinct sizes.

    Spans are pre-aggregated by size. Values are centred on each operation's means and squared residuals are summed
    directly, because subtracting large sums of squares causes catastrophic cancellation when the fit is good.
    """
    digits = F.regexp_extract(attribute(BODY_SIZE), r"\A[0-9]{1,9}\z", 0)
    size = F.when(
        F.col("kind").isin("PRODUCER", "CONSUMER"), digits.try_cast("double")
    ).alias("size")
    spans = deduplicate_spans(deliveries, service(), "span_name", "duration_us", size)
    valid_spans = spans.filter((F.col("duration_us") >= 0) & F.col("size").isNotNull())
    duration_aggs = alias_columns(
        spans=F.count("*"),
        mean_us=F.avg("duration_us"),
        variance=F.var_pop("duration_us"),
    )
    size_stats = materialize(
        valid_spans.groupBy(*OPERATION_KEY, "size").agg(*duration_aggs)
    )

    def weighted_mean(value: Column) -> Column:
        return F.sum(F.col("spans") * value) / F.sum("spans")

    def with_operation_aggs(df: DataFrame, **aggs: Column) -> DataFrame:
        per_operation = materialize(
            df.groupBy(*OPERATION_KEY).agg(*alias_columns(**aggs))
        )
        return lookup_join(df, per_operation, OPERATION_KEY, "inner", ["size"])

    with_means = with_operation_aggs(
        size_stats,
        sizes=F.count("*"),
        mid_size=weighted_mean(F.col("size")),
        mid_us=weighted_mean(F.col("mean_us")),
    )
    dx = F.col("size") - F.col("mid_size")
    dy = F.col("mean_us") - F.col("mid_us")
    with_slope = with_operation_aggs(
        with_means.filter(F.col("sizes") > 1),
        slope=weighted_mean(dx * dy) / weighted_mean(dx * dx),
    )
    model_aggs = alias_columns(
        span_count=F.sum("spans"),
        base_us=F.first(F.col("mid_us") - F.col("slope") * F.col("mid_size")),
        us_per_byte=F.first("slope"),
        rmse_us=F.sqrt(
            weighted_mean(F.col("variance") + (dy - F.col("slope") * dx) ** 2)
        ),
    )
    return with_slope.groupBy(*OPERATION_KEY).agg(*model_aggs)
