"""Structured Streaming jobs that incrementally update purchase tables, totals and recommendations."""
