"""Structured Streaming versions of the cart and rental rules."""
