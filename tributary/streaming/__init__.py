"""Structured Streaming jobs over the change-file landing folder."""
