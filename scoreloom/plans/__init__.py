"""Predefined jobs over the standard tables. Each takes a SparkSession and the data directory and returns its result."""
