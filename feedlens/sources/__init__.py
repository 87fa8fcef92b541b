"""Data sources and sinks: input tables, dumps, topics and stored tables."""
