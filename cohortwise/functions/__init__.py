"""Shared utilities: SQL expression builders and executor-side NumPy helpers."""
