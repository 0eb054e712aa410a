"""Structured Streaming jobs that update tables, marts and alerts as polls arrive."""
