"""Data sources and sinks: text logs, Parquet tables, reports and scratch directories."""
