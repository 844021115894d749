"""Checkpointed Structured Streaming jobs over topics and landed feeds."""
