"""Data sources and sinks: input tables, topics, persisted tables and text logs."""
