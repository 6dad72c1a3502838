"""Structured Streaming jobs: file ingest into bronze and keyed upsert into silver and gold."""
