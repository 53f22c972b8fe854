"""Continuous ingest of uploaded result files with Structured Streaming."""
