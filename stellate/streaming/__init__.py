"""Structured Streaming jobs over the cart message feed."""
