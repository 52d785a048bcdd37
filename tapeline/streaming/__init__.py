"""Structured Streaming jobs: ingest, fan-out, live metrics, de-duplication and thinning."""
