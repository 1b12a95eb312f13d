"""Structured Streaming jobs: checkpointed, resumable, idempotent sinks."""
