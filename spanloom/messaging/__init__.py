"""Jobs that publish, relay and consume keyed messages, and reports on topics and their consumer groups."""
