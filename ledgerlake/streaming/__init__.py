"""Continuous ingest of landed files into silver with Structured Streaming."""
