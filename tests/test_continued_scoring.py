"""Tests that incremental scoring matches a single full run despite failures, reruns and overlapping inputs."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import odd_tables
from tests.brute_force import datasets
from tests.brute_force import formulas as f
from tests.brute_force.models import resume_sequence_scoring
from tests.brute_force.tables import FEATURES
from tests.comparing import assert_same_rows, collect_rows
from tests.restarting import data_files, stopping_at
from trendspark.jobs import continued_scoring
from trendspark.jobs.continued_scoring import (
    INVALID_MODELS,
    MODEL_STATE,
    SCORES,
    SKIPPED,
)
from trendspark.sources.batches import BatchStore
from trendspark.sources.outputs import InputsChangedError
from trendspark.sources.tables import LSTM_CLASSIFIERS


class IncrementalScoringHarness:
    """Test harness that overwrites one input file with each batch, so earlier batches cannot be reread."""

    def __init__(self, spark, tables, folder):
        self.spark = spark
        self.folder = folder
        self.models = LSTM_CLASSIFIERS.path(tables.folder)
        self.days = list(datasets.feature_table(tables))
        self.dates = sorted({row["trade_date"] for row in self.days})
        self.scores, self.memory = (
            BatchStore(spark, f"{folder}/{name}") for name in ("scores", "memory")
        )

    def deliver(self, dates, *extra_rows):
        batch = pa.Table.from_pylist(
            [*(row for row in self.days if row["trade_date"] in dates), *extra_rows]
        )
        pq.write_table(
            batch.select(["asset", "trade_date", *FEATURES]), self.folder / "new"
        )

    def run(self, run_no, memory=None):
        paths = (
            f"{self.folder}/new",
            self.models,
            memory or self.memory.root,
            self.scores.root,
        )
        return continued_scoring.continue_scoring(self.spark, *paths, run_no)


def test_scores_each_row_exactly_once_across_failures_reruns_and_overlaps(
    spark, odd, tmp_path
):
    harness = IncrementalScoringHarness(spark, odd, tmp_path)
    dates = harness.dates
    first_row = min(harness.days, key=lambda row: row["trade_date"])
    harness.deliver(
        dates[:150],
        first_row,
        first_row | {"trade_date": None},
        first_row | {"trade_date": dates[-1], "nr_1": f.NAN},
    )
    harness.run(1)
    harness.deliver(dates[150:151])
    with stopping_at(BatchStore, "commit", 1):
        harness.run(2)
    with stopping_at(BatchStore, "commit", 2):
        harness.run(2)
    harness.deliver(dates[140:])
    last_run_rows = collect_rows(harness.run(3))
    written_files = data_files(tmp_path)
    assert_same_rows(harness.run(3), last_run_rows, "model_id trade_date", 0, 0)
    assert data_files(tmp_path) == written_files

    expected = list(resume_sequence_scoring(odd, dates[150:152]))
    assert {row["run_no"] for row in expected} == {1, 2, 3}
    assert_same_rows(harness.scores.read(SCORES), expected, "model_id trade_date")
    expected_state = [
        rows[-1] | {"last_date": rows[-1]["trade_date"]}
        for rows in f.group_rows(expected, "model_id").values()
    ]
    assert_same_rows(
        harness.memory.read(MODEL_STATE).drop("digest"), expected_state, "model_id"
    )
    overlapping_model_ids = {
        row["model_id"] for row in expected if row["trade_date"] in dates[140:151]
    }
    assert {
        row["model_id"] for row in harness.scores.read(SKIPPED).collect()
    } == overlapping_model_ids
    with pytest.raises(InputsChangedError, match="the next is 4"):
        harness.run(2)
    with pytest.raises(InputsChangedError, match="is not the memory"):
        harness.run(4, memory=f"{tmp_path}/elsewhere")


def test_changed_model_with_same_id_does_not_reuse_state(spark, odd, tmp_path):
    harness = IncrementalScoringHarness(spark, odd, tmp_path)
    harness.deliver(harness.dates[:-5])
    changed_id = harness.run(1).filter("asset = 'LONG1'").first()["model_id"]
    models = [
        row | {"out_bias": 9.0} if row["model_id"] == changed_id else row
        for row in odd.rows("lstm_classifiers")
    ]
    harness.models = odd_tables.write_table(
        tmp_path / "models", "lstm_classifiers", models
    )
    harness.deliver(harness.dates[-5:])
    assert harness.run(2).filter(f"model_id = {changed_id}").isEmpty()
    faults = dict(
        harness.scores.read_batch(INVALID_MODELS, 2)
        .select("model_id", "fault")
        .collect()
    )
    assert faults.pop(changed_id) == "changed" and len(faults) == 6
