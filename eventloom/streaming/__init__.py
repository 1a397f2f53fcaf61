"""Structured Streaming rollups fed from the event topic."""
