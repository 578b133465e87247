"""Parquet table sinks with safe overwrites, and table maintenance utilities."""
