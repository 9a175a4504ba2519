"""Structured Streaming jobs over the click-event stream."""
