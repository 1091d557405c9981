"""Tests that streaming jobs produce correct results with out-of-order data and across restarts."""

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import odd_tables
from tests.brute_force import streams
from tests.comparing import assert_same_rows
from trendspark.sources import batches
from trendspark.sources.tables import FORECASTER_LAYERS
from trendspark.streaming import ingest, models, panel_views

JOBS = {
    ingest.ReturnIngest: (streams.stream_return_ingest, "received_date"),
    panel_views.MonthlyReturns: (streams.stream_monthly_returns, "asset month_end"),
    panel_views.LatestVolatility: (streams.stream_volatility, "asset"),
    panel_views.LatestPositions: (streams.stream_positions, "asset"),
    panel_views.PortfolioReturns: (streams.stream_portfolio_return, "trade_date"),
    models.ClassifierMonitor: (
        streams.stream_classification_metrics,
        "run_id month_start",
    ),
    models.ForecastService: (streams.stream_signal_forecast, "asset"),
}


def run_scenario(scenario):
    """Deliver two out-of-order halves, each interrupted once, then late-arriving rows with some duplicates."""
    rows = scenario.tables.rows(scenario.job_type.source.name)
    late_date = odd_tables.DATES[550]
    is_late = np.array(
        [row["trade_date"] == late_date or row.get("ret", 0) is None for row in rows]
    )
    on_time_rows, late_rows = (
        np.array(rows)[mask].tolist() for mask in (~is_late, is_late)
    )
    scenario.deliver(on_time_rows[::2], stop="before_commit")
    scenario.assert_current()
    scenario.deliver(on_time_rows[1::2], stop="after_commit")
    scenario.assert_current()
    # Only a few assets have rows for the new date, but adding it decays the weights of all other assets.
    late_assets = {"long1", "GONE", "GAPPY"}
    scenario.deliver(
        [row for row in late_rows + on_time_rows[::40] if row["asset"] in late_assets]
    )
    scenario.assert_current()


def corrupt_files(files):
    """Overwrite files with invalid Parquet so that any attempt to read them fails."""
    assert files
    for file in files:
        file.write_bytes(b"not parquet")


def count_scanned_rows(df):
    """Execute the DataFrame and return the number of rows its file scans output, according to Spark's metrics."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        leaves.apply(n).metrics().apply("numOutputRows").value()
        for n in range(leaves.size())
    )


def test_corrections_in_every_bucket_skip_most_unaffected_rows(
    spark, tmp_path, spark_settings, monkeypatch
):
    columns = (
        "id AS record_id",
        "'A' || id DIV 1000 AS asset",
        "date_from_unix_date(id % 1000) AS trade_date",
    )
    feed = spark.range(400_000).selectExpr(*columns, "sin(id) / 100 AS ret")
    job = panel_views.LatestVolatility(spark, str(tmp_path), buckets=2)
    job.write_batch(feed, 0)
    job.store.commit(0)
    target_df = (
        job.store.read(job.records)
        .filter("trade_date = date'1970-02-01'")
        .dropDuplicates(["bucket"])
    )
    updates_df = job.store.write(
        job.records,
        1,
        target_df.withColumns({"record_id": F.lit(10**10), "ret": F.lit(0.5)}),
    )

    def recompute_state():
        return job.advance(updates_df, updates_df, 1, job.tracker()).select(
            "asset", "n_obs", "state"
        )

    with spark_settings({"spark.sql.adaptive.enabled": "false"}):
        assert (
            updates_df.count() == 2
            and 2000 < count_scanned_rows(recompute_state()) < 35_000
        )
    pushdown_rows = sorted(recompute_state().collect())
    monkeypatch.setattr(panel_views, "MOST_NAMED_ASSETS", 1)
    assert sorted(recompute_state().collect()) == pushdown_rows and [
        row["n_obs"] for row in pushdown_rows
    ] == [1000, 1000]


def test_stream_processes_one_file_per_micro_batch_across_snapshots(
    spark, odd, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "SNAPSHOT_INTERVAL", 2)
    for part in range(4):
        odd_tables.write_table(
            tmp_path / "landing" / f"{part}.parquet", "daily_returns", odd.feed[part::4]
        )
    job = panel_views.MonthlyReturns(spark, str(tmp_path / "output"))
    query = job.start(job.source.stream(spark, str(tmp_path / "landing"), max_files=1))
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.store.committed() == [0, 1, 2, 3]
    assert_same_rows(
        job.result(), streams.stream_monthly_returns(odd), "asset month_end"
    )
