"""Batch jobs that write tables, and planning helpers."""
