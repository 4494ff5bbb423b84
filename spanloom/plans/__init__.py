"""Reusable DataFrame transformations that give exact results and keep partitions balanced under key skew."""
