"""Data sources and sinks: raw snapshots, stored tables and SQL databases."""
