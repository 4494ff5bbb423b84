"""The trace store: trace assembly, span table storage and maintenance, and trace search."""
