"""Tests that the forecaster signal export drops null and NaN positions and computes each position once."""

import math
import re

from tests import odd_tables
from tests.odd_tables import DATES
from tests.written_plans import written_plans
from trendspark.jobs.datasets import export_signals
from trendspark.operators.market import Market
from trendspark.sources.tables import DAILY_RETURNS


def test_position_expression_is_not_inlined_into_filters(spark, odd, tmp_path):
    with written_plans() as plans:
        export_signals(spark, DAILY_RETURNS.path(odd.folder), str(tmp_path))
    (plan,) = (plan for plan in plans if "SQRT" in plan)
    conditions = re.findall(r"[Cc]ondition ?: .*", plan)
    assert conditions and not any("SQRT" in condition for condition in conditions)


def test_drops_only_rows_with_missing_position(spark, odd, tmp_path, monkeypatch):
    # Asset codes and positions are synthetic.
    valid_rows = [("A", DATES[0], 0.0), ("A", DATES[-1], -0.5), (None, DATES[0], 0.25)]
    invalid_rows = [("A", DATES[1], None), ("A", DATES[2], math.nan)]
    signals_df = spark.createDataFrame(
        valid_rows + invalid_rows, "asset string, trade_date date, position double"
    )
    monkeypatch.setattr(Market, "signals", lambda *_: signals_df)
    exported_df = export_signals(spark, DAILY_RETURNS.path(odd.folder), str(tmp_path))
    assert sorted(map(tuple, exported_df.drop("split").collect()), key=repr) == sorted(
        valid_rows, key=repr
    )


def test_empty_feed_produces_empty_export(spark, tmp_path):
    feed_path = odd_tables.write_table(tmp_path / "feed", "daily_returns", [])
    assert export_signals(spark, feed_path, f"{tmp_path}/export").collect() == []
