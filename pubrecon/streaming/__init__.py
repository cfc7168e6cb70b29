"""Structured Streaming jobs that keep staged and reconciled tables current."""
