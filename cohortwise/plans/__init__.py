"""Batch pipelines that compose operators and persist their outputs."""
