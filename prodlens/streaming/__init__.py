"""Structured Streaming versions of the feed and messenger jobs."""
