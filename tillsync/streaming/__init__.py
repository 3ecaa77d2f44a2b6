"""Structured Streaming jobs that resume from their checkpoint after a stop."""
