"""Structured Streaming jobs: merging delivery files as they arrive."""

__all__ = []
