"""Structured Streaming jobs over the till's checkout feed."""
