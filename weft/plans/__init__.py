"""Batch jobs. Each job takes the SparkSession and the folder holding its
input tables (``<root>/<table>.parquet``) and returns a DataFrame."""
