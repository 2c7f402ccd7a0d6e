"""Batch jobs that modify the store. Each is safe to rerun after an interruption."""
