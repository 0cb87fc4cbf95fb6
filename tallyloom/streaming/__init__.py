"""Structured Streaming jobs. Each takes a streaming DataFrame, an output path and a checkpoint location."""
