"""Structured Streaming jobs: incremental loads that survive restarts from their checkpoints."""
