"""Key columns and brute-force reference results for deterministic queries."""

from importlib import import_module
from trendspark.plans import data, models, series, steps

DAY_KEY = "asset trade_date"
CELL_KEY = "file_id asset_ord trade_date"


def brute_force(query, tables):
    module = import_module(f"tests.brute_force.{query.__module__.rpartition('.')[2]}")
    return getattr(module, query.__name__)(tables)
