"""Structured Streaming jobs: topic ingest, change-feed apply and publish,
windowed alerts and request/response matching."""
