"""Structured Streaming jobs: running counters and live scoring."""
