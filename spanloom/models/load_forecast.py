"""Day-ahead forecast of hourly message counts per topic.

The hour-of-day mean is unbiased but noisy for a bursty topic. A sinusoid fitted to the daily profile is stable
but misses real peaks, such as a nightly job. The forecast shrinks each mean towards the sinusoid by at most a
fraction of its standard error (limited translation; Efron and Morris, 1972). This smooths out noise while
preserving peaks that recur daily.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanloom.functions.columns import alias_columns
from spanloom.functions.times import HOUR, floor_div
from spanloom.plans.scratch import materialize

HOURS_PER_DAY = 24
MAX_MOVE_IN_ERRORS = 0.25


def backtest_last_day(messages: DataFrame) -> DataFrame:
    """Forecast the latest date from earlier dates, per topic and hour, and include the ``actual`` count."""
    return _forecast(messages, days_ahead=0)


def forecast_next_day(messages: DataFrame) -> DataFrame:
    """Forecast the day after the latest date from the full history, per topic and hour."""
    return _forecast(messages, days_ahead=1).drop("actual")


def _forecast(messages: DataFrame, days_ahead: int) -> DataFrame:
    epoch_hour = floor_div(F.unix_micros("ts"), HOUR)
    time_columns = alias_columns(
        day=floor_div(epoch_hour, HOURS_PER_DAY),
        hour=F.pmod(epoch_hour, F.lit(HOURS_PER_DAY)),
    )
    counts = materialize(messages.groupBy("topic", *time_columns).count())
    first_day, last_day = (
        day or 0 for day in counts.agg(F.min("day"), F.max("day")).first()
    )
    target_day = last_day + days_ahead
    history_days = max(1, target_day - first_day)

    past_count = F.when(F.col("day") < target_day, F.col("count").cast("double"))
    hourly_stats = counts.groupBy("topic", "hour").agg(
        *alias_columns(
            mean=F.sum(past_count) / history_days,
            mean_square=F.sum(past_count * past_count) / history_days,
        ),
        F.sum(F.when(F.col("day") == target_day, F.col("count"))).alias("actual"),
    )
    all_hours = (
        counts.select("topic")
        .distinct()
        .withColumn("hour", F.explode(F.lit(list(range(HOURS_PER_DAY)))))
    )
    profile = all_hours.join(hourly_stats, ["topic", "hour"], "left").fillna(0)

    mean = F.col("mean")
    standard_error = F.sqrt(
        F.greatest(F.col("mean_square") - mean * mean, F.lit(0.0))
        / max(1, history_days - 1)
    )
    max_adjustment = MAX_MOVE_IN_ERRORS * standard_error
    forecast = F.greatest(
        F.least(_fit_daily_seasonality(), mean + max_adjustment), mean - max_adjustment
    )
    hour_start = F.timestamp_micros(
        (F.col("hour").cast("bigint") + target_day * HOURS_PER_DAY) * HOUR
    )
    return profile.select(
        "topic", hour_start.alias("hour_start"), "actual", forecast.alias("forecast")
    )


def _fit_daily_seasonality() -> Column:
    """Fit a least-squares sinusoid to each topic's 24 hourly means and evaluate it at each row's hour."""
    mean = F.col("mean")
    topic_window = Window.partitionBy("topic")
    angle = 2 * math.pi / HOURS_PER_DAY * F.col("hour")
    fourier_terms = [
        2 * F.avg(mean * basis).over(topic_window) * basis
        for basis in (F.cos(angle), F.sin(angle))
    ]
    return sum(fourier_terms, F.avg(mean).over(topic_window))
