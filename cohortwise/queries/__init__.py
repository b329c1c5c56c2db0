"""Predefined reports and jobs. Each takes a SparkSession and the directory containing the bank's tables."""
