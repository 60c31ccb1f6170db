"""Preparation of training text: identification, deduplication, filtering, formatting and mixing."""
