"""Readers and writers for the store, CSV exports, JSON Lines and relational databases."""
