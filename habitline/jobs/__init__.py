"""Batch jobs that write reports, stored tables and extracts."""
