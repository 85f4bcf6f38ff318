"""Batch jobs that read files or maintain tables, and are safe to interrupt and rerun."""
