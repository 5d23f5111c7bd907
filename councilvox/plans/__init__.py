"""End-to-end jobs over a folder of archive tables.

Each job takes a SparkSession and the folder holding the tables
(``<folder>/<table>.parquet``) plus keyword parameters, and returns a DataFrame.
"""
