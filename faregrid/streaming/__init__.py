"""Structured Streaming: incremental ingestion and continuously maintained marts."""
