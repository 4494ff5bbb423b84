"""Publish sensor readings to topics, merge those topics, and monitor the readings."""
