"""Structured Streaming jobs that keep the feed's tables current."""
