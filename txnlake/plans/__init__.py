"""Batch jobs. Each takes a session and paths, reads tables, writes output and returns a report."""
