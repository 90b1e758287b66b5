"""Structured Streaming jobs over the run log and the published tree."""
