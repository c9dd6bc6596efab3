"""Structured Streaming jobs: snapshot ingestion and incremental table updates from Bronze."""
