"""Structured Streaming jobs that update tables incrementally as a run's data arrives."""
