"""Batch jobs that write files or tables to the given output paths."""
