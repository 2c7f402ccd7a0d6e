"""Domain-agnostic utilities for processing large, skewed tables."""
