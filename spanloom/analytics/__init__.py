"""Reports over the span table: latency, service dependencies, trace structure and data quality."""
