"""Validation, as-of alignment and spike detection for typed sensor readings.

Lookback is always time-bounded, so each sensor's readings are partitioned into independent time slots, each
including a copy of the readings just before it. Slots that are still skewed, because many devices share a name or
because of a retry storm, are split further.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanloom import schemas
from spanloom.functions.entries import last_entry
from spanloom.functions.text import as_text, parse_strict_int
from spanloom.functions.times import floor_div, to_micros
from spanloom.plans.joins import SALT_COLUMN, HotKeys
from spanloom.plans.ordered import split_with_overlap
from spanloom.sensors.metrics import SENSOR_HEADER, Metric
from spanloom.sources.table import Table

READING_SCHEMA = (
    "topic string, record_id bigint, sensor_name string, ts timestamp, reading int"
)

SLOT_PER_LOOKBACK = 4


def sensor_name() -> Column:
    """Extract the sensor name from a message's last ``sensor-name`` header."""
    return as_text(last_entry("headers", SENSOR_HEADER)["value"])


def named_readings(messages: DataFrame) -> DataFrame:
    """Parse messages that have a sensor name and a plain integer payload into readings, without range validation."""
    parsed = messages.select(
        "topic",
        "record_id",
        sensor_name().alias("sensor_name"),
        "ts",
        parse_strict_int("msg_value").alias("reading"),
    )
    return parsed.filter(
        F.col("sensor_name").isNotNull() & F.col("reading").isNotNull()
    )


def with_verdict(messages: DataFrame, metric: Metric) -> DataFrame:
    """Add the parsed ``reading`` and a ``verdict`` of ``missing``, ``malformed``, ``out_of_range`` or ``ok``."""
    verdict = (
        F.when(F.zeroifnull(F.octet_length("msg_value")) == 0, "missing")
        .when(F.col("reading").isNull(), "malformed")
        .when(F.col("reading").between(metric.low, metric.high), "ok")
        .otherwise("out_of_range")
    )
    return messages.withColumn("reading", parse_strict_int("msg_value")).withColumn(
        "verdict", verdict
    )


class ValidatedReadings:
    """A typed table of valid readings and a quarantine table of raw invalid messages."""

    def __init__(self, spark: SparkSession, path: str):
        self.good = Table(spark, f"{path}/readings", READING_SCHEMA)
        self.quarantine = Table(
            spark,
            f"{path}/quarantine",
            f"{schemas.MESSAGE_SCHEMA}, reading int, verdict string",
        )

    def add(self, validated: DataFrame, write_id: str | None = None) -> None:
        """Append each row returned by ``with_verdict`` to the readings table or the quarantine table."""
        is_valid = F.col("verdict") == "ok"
        self.quarantine.append(validated.filter(~is_valid), write_id)
        self.good.append(
            validated.filter(is_valid).withColumn("sensor_name", sensor_name()),
            write_id,
        )


def align_readings(
    pressure: DataFrame,
    temperature: DataFrame,
    max_age: timedelta = timedelta(seconds=60),
) -> DataFrame:
    """As-of join each pressure reading to its sensor's latest temperature that is at most ``max_age`` old.

    Both inputs are unioned and sorted together, which avoids generating candidate pairs.
    """
    lookback_us = to_micros(max_age)
    partition_keys = ["sensor_name", "slot"]
    left = pressure.withColumn("slot", _slot(F.unix_micros("ts"), lookback_us))
    latest_temperature = F.max_by(F.struct("ts", "reading"), "record_id").alias("offer")
    right = _assign_overlapping_slots(
        temperature.groupBy("sensor_name", "ts").agg(latest_temperature), lookback_us
    )
    hot_keys = HotKeys.find(left, partition_keys)
    combined = hot_keys.spread(left, partition_keys, ["record_id"]).unionByName(
        hot_keys.copy(right, partition_keys), allowMissingColumns=True
    )

    is_pressure = F.col("offer").isNull()
    running_window = (
        Window.partitionBy(*partition_keys, SALT_COLUMN)
        .orderBy("ts", is_pressure)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    aligned = combined.withColumn(
        "latest", F.last("offer", ignorenulls=True).over(running_window)
    ).filter(is_pressure)
    age_us = F.unix_micros("ts") - F.unix_micros("latest.ts")
    return aligned.select(
        "record_id",
        "sensor_name",
        "ts",
        F.col("reading").alias("pressure"),
        F.when(age_us <= lookback_us, F.col("latest.reading")).alias("temperature"),
        F.when(age_us <= lookback_us, age_us).alias("age_us"),
    )


def find_spikes(
    readings: DataFrame,
    history: int = 9,
    max_age: timedelta = timedelta(seconds=60),
    factor: int = 4,
) -> DataFrame:
    """Return readings more than ``factor`` MADs from the median of the sensor's previous ``history`` readings.

    The median absolute deviation (MAD) is floored at 1 so that a small change on a stuck sensor is not flagged. A
    reading is evaluated only if its entire history is at most ``max_age`` old.
    """
    if history < 1 or history % 2 == 0:
        raise ValueError(
            "the history must be an odd number of readings, so that its median is one of them"
        )
    lookback_us = to_micros(max_age)
    at_us = F.unix_micros("ts")
    partition_keys = ["topic", "sensor_name", "slot"]
    sort_keys = ["ts", "record_id"]
    chunks = split_with_overlap(
        _assign_overlapping_slots(readings, lookback_us),
        partition_keys,
        sort_keys,
        history,
    )
    chunk_window = Window.partitionBy(*partition_keys, "piece").orderBy(*sort_keys)
    windowed = chunks.withColumns(
        {
            "recent": F.array(
                *(
                    F.lag("reading", offset).over(chunk_window)
                    for offset in range(1, history + 1)
                )
            ),
            "oldest_us": F.lag(at_us, history).over(chunk_window),
        }
    )
    is_original = ~F.col("is_copy") & (F.col("slot") == _slot(at_us, lookback_us))
    eligible = windowed.filter(
        is_original & (at_us - F.col("oldest_us") <= lookback_us)
    )

    def median(values: Column) -> Column:
        return F.sort_array(values)[history // 2]

    def abs_deviation(value: Column) -> Column:
        return F.abs(value.cast("bigint") - F.col("baseline"))

    median_abs_deviation = median(
        F.array(*(abs_deviation(F.col("recent")[index]) for index in range(history)))
    )
    scored = eligible.withColumn("baseline", median(F.col("recent"))).withColumn(
        "spread", median_abs_deviation
    )
    spikes = scored.filter(
        abs_deviation(F.col("reading")) > factor * F.greatest("spread", F.lit(1))
    )
    return spikes.select(
        "topic", "record_id", "sensor_name", "reading", "baseline", "spread"
    )


def _slot(at_us: Column, lookback_us: int) -> Column:
    return floor_div(at_us, max(1, SLOT_PER_LOOKBACK * lookback_us))


def _assign_overlapping_slots(readings: DataFrame, lookback_us: int) -> DataFrame:
    """Assign each reading to its time slot, and replicate it to the next slot if it is within that slot's lookback."""
    at_us = F.unix_micros("ts")
    slots = F.sequence(
        _slot(at_us, lookback_us), _slot(at_us + lookback_us, lookback_us)
    )
    return readings.withColumn("slot", F.explode(slots))
