"""Structured Streaming jobs over the event log and landed edge files."""
