"""End-to-end jobs over the indicator, hospital and validation tables.

Each query is a function of ``(spark, table_dir)`` that reads the raw tables
of ``table_dir`` with their declared schemas and returns a DataFrame.
"""
