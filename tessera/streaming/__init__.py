"""Structured Streaming versions of the prediction loop and request-rate monitoring."""
