"""Structured Streaming jobs driven by arriving order snapshots."""
