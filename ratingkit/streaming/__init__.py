"""Structured Streaming jobs: stream aggregations of the rating log and lines, and idempotent sinks."""
