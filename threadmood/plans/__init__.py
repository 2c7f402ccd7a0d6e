"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

The directory contains either a store or plain tables named ``<table>.parquet``, and is never
modified: queries that write run against a temporary copy, as a dry run of the underlying job.
Each ``*_sql`` module provides reference DuckDB SQL for its sibling module, used in tests.
"""
