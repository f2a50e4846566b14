"""Structured Streaming jobs over a feed stream, restartable from a checkpoint."""
