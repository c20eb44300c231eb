"""Structured Streaming jobs over the session feed."""
