"""Operators that clean, score, deduplicate, mix and shard training text."""
