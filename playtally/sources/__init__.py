"""Data sources and sinks: topics, catalog tables, folders and report outputs."""
