"""Structured Streaming jobs: calculator requests, roster requests, salary report, batch landing."""
