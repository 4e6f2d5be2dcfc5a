"""Structured Streaming jobs over delivered listing CSV lines."""
