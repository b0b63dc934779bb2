"""Structured Streaming jobs over the trip and dispatch feeds."""
