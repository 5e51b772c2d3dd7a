"""Structured Streaming jobs: stream joins, changelogs, enrichment and sinks."""
