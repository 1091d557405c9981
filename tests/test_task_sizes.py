"""Tests that window operations scale their task count with the feed size and share a single shuffle."""

import re

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, collect_rows
from trendspark.jobs.datasets import ModelRun
from trendspark.operators import panel, partitioning
from trendspark.plans import steps
from trendspark.sources.outputs import Outputs
from trendspark.sources.tables import DAILY_RETURNS


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(partitioning, "SERIES_ROWS_PER_TASK", 400)
    monkeypatch.setattr(panel, "_HOT_RECORDS", 400)


def get_shuffle_keys(df, capsys):
    """Return two lists of shuffle keys: shuffles with an explicit partition count, and shuffles sized by AQE."""
    df.explain()
    plan = re.sub(r"#\d+L?", "", capsys.readouterr().out)
    shuffles = re.findall(r"Exchange hashpartitioning\((.*?), \d+\), (\w+)", plan)
    return [
        [keys for keys, origin in shuffles if origin == kind]
        for kind in ("REPARTITION_BY_NUM", "ENSURE_REQUIREMENTS")
    ]


def capture_writes(monkeypatch, store_cls):
    """Spy on the store class's write method and return a list that records the arguments of each call."""
    original_write, calls = store_cls.write, []

    def record_write(self, *args):
        calls.append(args)
        return original_write(self, *args)

    monkeypatch.setattr(store_cls, "write", record_write)
    return calls


def make_skewed_feed(spark, n_assets):
    """Build a feed with 20 days per asset, then double its size with corrections that all belong to asset 0."""
    row_id = F.col("id")
    return spark.range(40 * n_assets, numPartitions=2).select(
        row_id.alias("record_id"),
        F.when(row_id < 20 * n_assets, F.floor(row_id / 20))
        .otherwise(0)
        .cast("string")
        .alias("asset"),
        F.date_from_unix_date((row_id % 20).cast("int")).alias("trade_date"),
        (row_id / 1e6).alias("ret"),
    )


@pytest.mark.parametrize("n_assets", [100, 600])
def test_partition_size_is_bounded_regardless_of_feed_size_or_skew(spark, n_assets):
    feed = make_skewed_feed(spark, n_assets)
    layout = panel.FeedLayout.of(feed)
    counts_df = (
        layout.deal(feed)
        .select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
    )
    partition_sizes = [row["count"] for row in counts_df.collect()]
    assert (
        layout.hot_assets == ["0"]
        and sum(partition_sizes) == 20 * n_assets
        and max(partition_sizes) < 2 * 400
    )


def test_histories_match_observations_for_edge_case_and_empty_feeds(spark, odd):
    feed = DAILY_RETURNS.load(spark, odd.folder)
    layout = panel.FeedLayout.of(feed)
    assert layout.hot_assets and layout.n_tasks > 1
    assert_same_rows(
        panel.histories(feed, layout),
        collect_rows(panel.observations(feed)),
        "asset trade_date",
    )
    assert panel.histories(feed.limit(0)).collect() == []


def test_model_jobs_build_features_with_explicit_partition_count(
    spark, odd, tmp_path, capsys, monkeypatch
):
    writes = capture_writes(monkeypatch, Outputs)
    ModelRun(spark, DAILY_RETURNS.path(odd.folder), str(tmp_path), settings=None)
    explicit_keys, adaptive_keys = get_shuffle_keys(dict(writes)["features"], capsys)
    assert explicit_keys == ["asset"] and "asset" not in adaptive_keys
