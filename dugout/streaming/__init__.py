"""Structured Streaming jobs: ingest over landed files and live standings."""
