"""Predefined queries that take a SparkSession and an input directory and return a DataFrame.

Most are evaluated lazily. Queries that wrap a job write to a scratch directory and return the
job's main table; call the job directly to persist its outputs.
"""
