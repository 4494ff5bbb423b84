"""Sensor metric definitions and their derived topic names, labels and record keys."""

from __future__ import annotations

from dataclasses import dataclass

SENSOR_HEADER = "sensor-name"


@dataclass(frozen=True)
class Metric:
    """A measured quantity and its normal range (inclusive)."""

    name: str
    low: int
    high: int

    @property
    def topic(self) -> str:
        """The topic that this metric's readings are published to."""
        return f"{self.name}-topic"

    @property
    def label(self) -> str:
        """The tag that identifies this metric in the merged topic."""
        return self.name.upper()

    @property
    def record_key(self) -> str:
        """The key of this metric's merged records."""
        return f"{self.name}-key"


# Pressure is in hPa and temperature in degrees Celsius.
PRESSURE = Metric("pressure", 900, 1199)
TEMPERATURE = Metric("temperature", 20, 34)
METRICS = (PRESSURE, TEMPERATURE)
