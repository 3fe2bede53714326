"""Structured Streaming jobs: the report over arriving facts, and stores kept current from a change log."""
