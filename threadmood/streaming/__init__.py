"""Structured Streaming jobs. Late data is never dropped, and batch replays are idempotent."""
