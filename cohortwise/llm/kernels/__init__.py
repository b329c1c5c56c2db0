"""Executor-side NumPy kernels that process one bounded batch of rows at a time."""
