"""Predefined jobs over an archive folder. Each takes ``(spark, folder)`` and returns a DataFrame.

Jobs that write use a new scratch lakehouse in the cluster's shared folder and return the data
read back from it. Each ``*_sql`` module holds the DuckDB reference queries for the matching PySpark
module, and the tests compare the results of the two.
"""
