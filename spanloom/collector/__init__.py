"""Receive and validate OTLP export requests, quarantine invalid input, and forward valid spans."""
