"""Reusable DataFrame operators with no chart-specific logic."""
