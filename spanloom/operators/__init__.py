"""DataFrame transformations on messages, spans and traces, used as building blocks for the jobs."""
