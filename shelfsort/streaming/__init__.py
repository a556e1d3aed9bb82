"""Structured Streaming jobs that keep tables up to date and can be restarted at any point."""
