"""Structured Streaming ingest jobs: collector routing, daily DAU dedup, orders, change capture."""
