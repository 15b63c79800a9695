"""Structured Streaming jobs that keep the lake layers and a few live tables up to date."""
