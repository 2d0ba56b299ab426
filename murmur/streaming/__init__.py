"""Structured Streaming jobs over topic logs, replay-safe per micro-batch."""
