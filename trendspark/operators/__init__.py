"""Reusable DataFrame transformations composed from Spark's built-in operators."""
