"""Structured Streaming loads that keep history tables current micro-batch by micro-batch."""
