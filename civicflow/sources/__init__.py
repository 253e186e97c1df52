"""Readers: single files in any Spark format, period drops, provenance and stored tables."""
