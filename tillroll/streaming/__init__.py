"""Structured Streaming jobs: continuous conform, keyed weekly merges and orphan monitoring."""
