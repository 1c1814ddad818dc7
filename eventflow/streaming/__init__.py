"""Checkpointed Structured Streaming jobs: capture, relay, landing."""
