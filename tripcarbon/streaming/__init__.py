"""Structured Streaming jobs that keep the raw, clean, fact and summary tables current."""
