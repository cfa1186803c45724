"""Structured Streaming jobs, restartable from their checkpoints."""
