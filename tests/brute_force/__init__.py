"""Brute-force reference implementations of every query, written in plain Python from the query definitions.

This package does not import the library under test. Each query takes a :class:`Tables` and returns
its rows as dictionaries, with NaN or None for missing values.
"""

from tests.brute_force.tables import Tables

__all__ = ["Tables"]
