"""Preparing training text: deduplication, cleaning, scoring, mixing, sharding and tokens."""
