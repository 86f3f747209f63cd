"""Runnable jobs: each takes a SparkSession and the folder holding the stored
tables, reads what it needs and returns the result DataFrame."""
