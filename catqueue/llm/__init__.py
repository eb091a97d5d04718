"""Preparation of training text: sharding, scanning, deduplication, mixing and tokenization."""
