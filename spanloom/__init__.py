"""Traced message streams on PySpark: move messages, record their spans, store and analyse the traces."""

__version__ = "0.1.0"
