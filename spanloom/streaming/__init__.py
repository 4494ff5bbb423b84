"""Shared utilities for streaming jobs: query execution, deduplication and sessionization."""
