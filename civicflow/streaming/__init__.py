"""Structured Streaming jobs that keep tables current while delivered files land."""
