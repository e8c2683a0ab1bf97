"""Batch jobs. Each takes a SparkSession and the input table directory and returns a DataFrame."""
