"""Structured Streaming jobs over the claims feed (micro-batch, checkpointed)."""
