"""Structured Streaming jobs that keep the indicator outputs current as inputs land."""
