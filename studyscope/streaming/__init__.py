"""Incremental click ingestion and continuously maintained click views."""
