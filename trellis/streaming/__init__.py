"""Structured Streaming jobs that keep edge and co-occurrence tables current."""
