"""Structured Streaming jobs for the feeds that land continuously."""
