"""Structured Streaming jobs that score arriving traffic with a stored detector."""
