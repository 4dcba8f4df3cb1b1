"""Structured Streaming jobs that keep request summaries current as dumps land."""
