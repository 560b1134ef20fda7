"""Preparation of training text: extraction, filtering, deduplication, formatting, encoding and sharding."""
