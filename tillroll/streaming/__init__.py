"""Incremental jobs with Structured Streaming over the landing logs."""
