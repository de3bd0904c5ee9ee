"""Continuous ingest and event-time aggregates with Structured Streaming."""
