"""Structured Streaming ingest of landed responses and continuously maintained views."""
