"""Data sources and sinks: publisher APIs, response logs, snapshots, tables and CSV."""
