"""Streaming sensor monitors: windowed statistics, reading pairs and inactivity gaps.

Each monitor maintains a table that reflects all data processed so far and updates it when late data arrives.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spanloom.functions.columns import alias_columns
from spanloom.functions.times import floor_div, to_micros
from spanloom.plans.joins import SALT_COLUMN, HotKeys
from spanloom.plans.scratch import cached
from spanloom.plans.sessions import as_intervals
from spanloom.sources.keyed_table import KeyedTable
from spanloom.sources.table import COMMIT_COLUMN
from spanloom.sources.time_log import TimeIndexedTable, period_of, get_time_range
from spanloom.streaming.runner import Run
from spanloom.streaming.session_table import SessionTable

READING_WINDOW_SCHEMA = """
    topic string, sensor_name string, window_start timestamp,
    readings bigint, min_reading int, max_reading int, total bigint
"""
READING_PAIR_SCHEMA = """
    sensor_name string, pressure_id bigint, temperature_id bigint, pressure int, temperature int, ts timestamp
"""
_JOIN_SIDES = ("pressure", "temperature")

# The join is many-to-many within a time slot, so each task gets far fewer rows than in a many-to-one join.
READINGS_PER_SALT = 100


class ReadingWindows(KeyedTable):
    """Statistics of each sensor's readings over sliding windows."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            READING_WINDOW_SCHEMA,
            ["topic", "sensor_name", "window_start"],
            _merge_window_stats,
        )

    def follow(
        self,
        readings: DataFrame,
        run_config: Run,
        length: str = "10 minutes",
        slide: str = "5 minutes",
    ) -> StreamingQuery:
        """Upsert each micro-batch's window aggregates. The table is the only state, so late data is never dropped."""
        aggregations = alias_columns(
            readings=F.count("*"),
            min_reading=F.min("reading"),
            max_reading=F.max("reading"),
            total=F.sum("reading"),
        )
        window_start = F.col("window.start").alias("window_start")

        def upsert_batch(batch: DataFrame, write_id: str) -> None:
            windowed = batch.withColumn("window", F.window("ts", length, slide))
            self.upsert(
                windowed.groupBy("topic", "sensor_name", window_start).agg(
                    *aggregations
                ),
                write_id,
            )

        return run_config.start(readings, upsert_batch, cache=False)

    def statistics(self) -> DataFrame:
        """Return one row per topic, sensor and window, with the mean in place of the total."""
        return (
            self.read()
            .withColumn("mean_reading", F.col("total") / F.col("readings"))
            .drop("total")
        )


class ReadingPairs:
    """Streaming full outer join of each sensor's pressure and temperature readings at most ``tolerance`` apart.

    Spark's stream-stream outer join requires a watermark and emits unmatched rows only after it passes. This class
    emits them immediately and retracts them if a match arrives, however late.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        tolerance: timedelta = timedelta(seconds=1),
    ):
        self.tolerance_us = to_micros(tolerance)
        seen_schema = "side string, record_id bigint, sensor_name string, ts timestamp, reading int"
        self.seen = TimeIndexedTable(spark, f"{path}/seen", seen_schema, "ts")
        self.table = KeyedTable(
            spark,
            f"{path}/pairs",
            f"{READING_PAIR_SCHEMA}, withdrawn boolean",
            ["pressure_id", "temperature_id"],
        )

    def follow(
        self, pressure: DataFrame, temperature: DataFrame, run_config: Run
    ) -> StreamingQuery:
        """Join each micro-batch with itself and with previously seen readings within the time tolerance."""
        left, right = (
            df.withColumn("side", F.lit(side))
            for df, side in zip((pressure, temperature), _JOIN_SIDES)
        )
        return run_config.start(
            left.unionByName(right).select(*self.seen.columns), self._match, cache=False
        )

    def read(self) -> DataFrame:
        """Return one row per matched pair, and one per unmatched reading with nulls for the other side."""
        return self.table.read().filter(~F.col("withdrawn")).drop("withdrawn")

    def _match(self, batch: DataFrame, write_id: str) -> None:
        commit = self.seen.record(batch, write_id)
        time_range = period_of(commit)
        if time_range is None or self.table.find(write_id):
            return
        candidates = self.seen.during(time_range.widened(self.tolerance_us))
        candidates = candidates.withColumns(
            {
                "at_us": F.unix_micros("ts"),
                "is_new": F.col(COMMIT_COLUMN) == commit.name,
            }
        )
        pressure, temperature = (
            candidates.filter(F.col("side") == side).select(
                "sensor_name",
                F.struct("record_id", "at_us", "reading", "is_new").alias(side),
            )
            for side in _JOIN_SIDES
        )
        with cached(self._new_pairs(pressure, temperature)) as pairs:
            changes = pairs.withColumn("withdrawn", F.lit(False))
            for readings, side in zip((pressure, temperature), _JOIN_SIDES):
                changes = changes.unionByName(
                    _get_unmatched_changes(readings, pairs, side),
                    allowMissingColumns=True,
                )
            output_columns = alias_columns(
                pressure_id=F.col("pressure.record_id"),
                temperature_id=F.col("temperature.record_id"),
                pressure=F.col("pressure.reading"),
                temperature=F.col("temperature.reading"),
                ts=F.timestamp_micros(F.least("pressure.at_us", "temperature.at_us")),
            )
            self.table.upsert(
                changes.select("sensor_name", *output_columns, "withdrawn"), write_id
            )

    def _new_pairs(self, pressure: DataFrame, temperature: DataFrame) -> DataFrame:
        """Join on sensor and time slot, salting hot keys to handle skew when many devices share a name.

        New pressure readings match both old and new temperature readings; old ones match only new ones.
        """
        tolerance_us = self.tolerance_us
        slot_width_us = max(1, 2 * self.tolerance_us)
        left_us = F.col("pressure.at_us")
        right_us = F.col("temperature.at_us")
        slots = F.sequence(
            floor_div(left_us - tolerance_us, slot_width_us),
            floor_div(left_us + tolerance_us, slot_width_us),
        )
        left = pressure.withColumn("slot", F.explode(slots))
        slot_counts = left.groupBy("sensor_name", "slot").count()
        hot_keys = HotKeys.of_counts(slot_counts, ["sensor_name"], READINGS_PER_SALT)

        is_new_values = F.when(
            F.col("pressure.is_new"), F.lit([True, False])
        ).otherwise(F.lit([True]))
        left = hot_keys.spread(
            left, ["sensor_name"], ["pressure.record_id"]
        ).withColumn("is_new", F.explode(is_new_values))
        right = temperature.withColumns(
            {
                "slot": floor_div(right_us, slot_width_us),
                "is_new": F.col("temperature.is_new"),
            }
        )
        candidates = left.join(
            hot_keys.copy(right, ["sensor_name"]),
            ["sensor_name", "slot", "is_new", SALT_COLUMN],
        )
        return candidates.filter(F.abs(left_us - right_us) <= tolerance_us).select(
            "sensor_name", *_JOIN_SIDES
        )


class SensorActivity(SessionTable):
    """Sessionizes each sensor's ticks. A silence is the gap between two sessions or after the last one."""

    def __init__(
        self, spark: SparkSession, path: str, max_gap: timedelta = timedelta(seconds=10)
    ):
        super().__init__(spark, path, "sensor_name", to_micros(max_gap))

    def follow(self, ticks: DataFrame, run_config: Run) -> StreamingQuery:
        """Extend, merge and close sessions as ticks arrive. Ticks with a null sensor name are ignored."""

        def upsert_batch(batch: DataFrame, write_id: str) -> None:
            if time_range := get_time_range(batch, "first_us", "last_us"):
                self.upsert(self.changes(batch, time_range), write_id)

        named_ticks = ticks.filter(F.col(self.key).isNotNull())
        return run_config.start(
            as_intervals(named_ticks, self.key, F.unix_micros("ts")), upsert_batch
        )

    def silences(self) -> DataFrame:
        """Return one row per gap. Ongoing gaps have a null ``back_ts`` and extend to the latest tick of any sensor."""
        sessions = self.sessions()
        latest_us = sessions.agg(F.max("last_us")).scalar()
        next_start_us = F.lead("first_us").over(
            Window.partitionBy(self.key).orderBy("first_us")
        )
        gaps = sessions.withColumn("back_us", next_start_us).select(
            self.key,
            F.timestamp_micros("last_us").alias("last_seen_ts"),
            F.timestamp_micros("back_us").alias("back_ts"),
            (F.coalesce("back_us", latest_us) - F.col("last_us")).alias("silent_us"),
        )
        return gaps.filter(F.col("silent_us") > self.gap_us)


def _merge_window_stats(parts: GroupedData) -> DataFrame:
    min_max_aggs = alias_columns(
        min_reading=F.min("min_reading"), max_reading=F.max("max_reading")
    )
    return parts.agg(
        *alias_columns(readings=F.sum("readings"), total=F.sum("total")), *min_max_aggs
    )


def _get_unmatched_changes(
    readings: DataFrame, pairs: DataFrame, side: str
) -> DataFrame:
    """Return new unmatched readings, plus retractions for earlier readings that matched in this batch."""
    new_readings = readings.filter(f"{side}.is_new").withColumn("paired", F.lit(False))
    matched = pairs.select("sensor_name", side, F.lit(True).alias("paired"))
    match_status = (
        new_readings.unionByName(matched)
        .groupBy("sensor_name", side)
        .agg(F.max("paired").alias("withdrawn"))
    )
    return match_status.filter(F.col("withdrawn") != F.col(f"{side}.is_new"))
