"""Structured Streaming jobs over arriving event logs and export batches."""
