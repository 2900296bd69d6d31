"""Structured Streaming versions of the sales landing and cleaning jobs."""

__all__ = []
