"""Ingest flat source records into the eight normalized tables."""
