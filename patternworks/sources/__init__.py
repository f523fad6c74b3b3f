"""Declared table schemas and readers, CSV ingest, and table writers (partitioned, bucketed, sorted)."""
