"""Data sources and sinks: input tables, topics, logs and output tables."""
