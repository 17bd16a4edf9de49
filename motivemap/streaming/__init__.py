"""Structured Streaming jobs that keep the catalog and its metrics up to date."""
