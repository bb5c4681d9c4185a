"""Structured Streaming jobs: continuous ingest and continuously refreshed hourly rollups."""
