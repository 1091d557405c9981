"""Incremental scoring with stored LSTM classifiers, resuming from the state saved by the previous run."""

import datetime
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendspark.jobs.running import write_tables
from trendspark.jobs.signal_store import open_market
from trendspark.models import classifier
from trendspark.operators.features import FEATURES, build_feature_rows
from trendspark.operators.panel import DAY_KEY, drop_missing
from trendspark.sources.batches import BatchStore, BatchTable
from trendspark.sources.filesystem import join_path
from trendspark.sources.outputs import InputsChangedError, Outputs, fingerprint
from trendspark.sources.tables import FEATURE_ROWS, LSTM_CLASSIFIERS

SCORES = BatchTable("scores")
INVALID_MODELS = BatchTable("invalid_models")
SKIPPED = BatchTable("skipped")
MODEL_STATE = BatchTable(
    "memory",
    keys=("model_id",),
    schema="model_id bigint, last_date date, n_seen bigint, hidden array<double>, cell array<double>, digest bigint",
)


class IncrementalScorer:
    """Scorer that keeps the model state (``memory``) and ``scores`` stores in sync across numbered runs.

    A run writes to both stores, then commits the scores followed by the state. A failure before the first commit
    has no visible effect. After a failure between the commits, the next run first completes the state commit.
    """

    def __init__(self, spark: SparkSession, memory: str, scores: str):
        self.memory = BatchStore(spark, memory)
        self.scores = BatchStore(spark, scores)

    def run(
        self,
        models: DataFrame,
        features_df: DataFrame,
        run_no: int,
        input_fingerprint: str,
    ) -> DataFrame:
        """Idempotently score the features identified by ``input_fingerprint`` and return the run's scores."""
        self._bring_into_step()
        if run_no >= self.scores.next_batch():
            self._write(models, _deduplicate_daily_rows(features_df), run_no)
            self.scores.commit(run_no, input_fingerprint)
            self.memory.commit(run_no, input_fingerprint)
        elif self.scores.stamp_of(run_no) != input_fingerprint:
            next_run = self.scores.next_batch()
            raise InputsChangedError(
                f"these rows are not run {run_no} of {self.scores.root}; the next is {next_run}"
            )
        return self.scores.read_batch(SCORES, run_no)

    def _bring_into_step(self) -> None:
        last_run = self.scores.next_batch() - 1
        if self.memory.next_batch() <= last_run and self.memory.is_written(
            MODEL_STATE, last_run
        ):
            self.memory.commit(last_run, self.scores.stamp_of(last_run))
        if (self.memory.next_batch() - 1, self.memory.stamp_of(last_run)) != (
            last_run,
            self.scores.stamp_of(last_run),
        ):
            raise InputsChangedError(
                f"{self.memory.root} is not the memory behind the scores in {self.scores.root}"
            )

    def _write(self, models: DataFrame, features_df: DataFrame, run_no: int) -> None:
        spark = self.memory.spark
        has_state = self.memory.next_batch() > 0
        memory = (
            self.memory.read(MODEL_STATE)
            if has_state
            else spark.createDataFrame([], MODEL_STATE.schema).limit(0)
        )
        digest_fault = F.when(F.col("digest") != classifier.weights_digest(), "changed")
        checked_df = classifier.with_faults(models).join(memory, "model_id", "left")
        checked_df = checked_df.withColumn("fault", F.coalesce("fault", digest_fault))
        valid_df = checked_df.filter(F.isnull("fault"))
        first_dates_df = features_df.groupBy("asset").agg(
            F.min("trade_date").alias("first_date")
        )
        skipped_df = valid_df.join(first_dates_df, "asset").filter(
            F.col("first_date") <= F.col("last_date")
        )
        scored_df = classifier.resume(valid_df, features_df)
        tables = {
            SCORES: scored_df.select(
                *scored_df.columns[:3],
                F.lit(run_no).alias("run_no"),
                *scored_df.columns[3:],
            ),
            INVALID_MODELS: checked_df.filter(F.isnotnull("fault")).select(
                "model_id", "asset", "fault"
            ),
            SKIPPED: skipped_df.select("model_id", "asset", "first_date", "last_date"),
        }
        scores, _, _ = write_tables(self.scores, run_no, tables)

        latest = F.max(
            F.struct(F.col("trade_date").alias("last_date"), "n_seen", "hidden", "cell")
        ).alias("latest")
        digests_df = valid_df.select(
            "model_id", classifier.weights_digest().alias("digest")
        )
        state_df = (
            scores.groupBy("model_id")
            .agg(latest)
            .select("model_id", "latest.*")
            .join(digests_df, "model_id")
        )
        self.memory.write(MODEL_STATE, run_no, state_df)


def continue_scoring(
    spark: SparkSession,
    features: str,
    models: str,
    memory: str,
    scores: str,
    run_no: int,
) -> DataFrame:
    """Score one numbered run of new feature rows, resuming each LSTM classifier from its saved state.

    Earlier features and scores are not read. Results are appended to ``scores``, and a model with no new rows keeps
    its state. Dates on or before a model's last scored date are ignored and reported in ``skipped``. Corrupt models,
    and those whose weights changed under the same ID, are listed in ``invalid_models``. Reruns are idempotent;
    reusing a run number with different input files raises an error.
    """
    models_df = LSTM_CLASSIFIERS.read(spark, models)
    features_df = FEATURE_ROWS.read(spark, features)
    return IncrementalScorer(spark, memory, scores).run(
        models_df, features_df, run_no, fingerprint(spark, [features])
    )


def score_by_periods(
    spark: SparkSession,
    models: str,
    returns: str,
    output: str,
    cuts: Sequence[datetime.date] = (),
) -> DataFrame:
    """Score the full history, starting a new run at each date in ``cuts``, and return all scores.

    Runs are numbered from 1. Daily runs can resume from the resulting ``memory`` and ``scores`` stores.
    Completed runs are skipped on restart.
    """
    market = open_market(spark, returns)
    models_df = LSTM_CLASSIFIERS.read(spark, models)
    outputs = Outputs.resume(spark, output, [returns, models], sorted(cuts))
    cutoffs = sorted(cuts)
    run_no_col = sum(
        (F.col("trade_date") >= F.lit(cutoff)).cast("int") for cutoff in cutoffs
    ) + F.lit(1)

    def write_partitions(path: str) -> None:
        features_df = build_feature_rows(market.observations(models_df)).select(
            *DAY_KEY, *FEATURES
        )
        features_df.withColumn("run_no", run_no_col).write.parquet(
            path, mode="overwrite", partitionBy="run_no"
        )

    df = spark.read.schema(f"{FEATURE_ROWS.schema}, run_no int").parquet(
        outputs.save_once("features", write_partitions)
    )
    scorer = IncrementalScorer(
        spark, join_path(output, "memory"), join_path(output, "scores")
    )
    for run_no, period in enumerate(pairwise([None, *cutoffs, None]), start=1):
        scorer.run(
            models_df, df.filter(F.col("run_no") == run_no), run_no, repr(period)
        )
    return scorer.scores.read(SCORES)


def _deduplicate_daily_rows(df: DataFrame) -> DataFrame:
    """Drop incomplete rows and deduplicate by asset and date, keeping the smallest feature struct."""
    complete_df = drop_missing(df.dropna(subset=DAY_KEY), FEATURES)
    return (
        complete_df.groupBy(*DAY_KEY)
        .agg(F.min(F.struct(*FEATURES)).alias("least"))
        .select(*DAY_KEY, "least.*")
    )
