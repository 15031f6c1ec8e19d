"""Structured Streaming jobs that keep roster tables current as edits and offers arrive."""
