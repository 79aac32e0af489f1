"""Structured Streaming jobs: landing ingest, continuous scoring, load monitoring."""
