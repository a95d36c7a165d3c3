"""Structured Streaming ingest: messages -> bronze history and silver minute revenue."""
