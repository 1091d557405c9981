"""Streaming jobs for classifier monitoring and forecast serving."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendspark.models import forecaster
from trendspark.operators import evaluation, panel, sequences
from trendspark.operators.sequences import WINDOW_STEPS
from trendspark.operators.series import slice_rows
from trendspark.sources.batches import BatchTable
from trendspark.sources.tables import FORECASTER_LAYERS, HOLDOUT_SCORES, SPLIT_SIGNALS
from trendspark.streaming.job import StreamJob


class ClassifierMonitor(StreamJob):
    """Maintain monthly confusion matrix counts and accuracy for each classifier run.

    Deduplication and aggregation both use Spark's state store, which grows with the number of
    distinct scores, so run this job with the RocksDB provider.
    """

    source = HOLDOUT_SCORES
    result_table = BatchTable("monthly_metrics", keys=("run_id", "month_start"))
    output_mode = "update"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        scores_df = evaluation.filter_valid_scores(stream_df).withColumn(
            "month_start", F.trunc("trade_date", "month")
        )
        return evaluation.confusion_counts(scores_df, self.result_table.keys)

    def write_batch(self, df: DataFrame, batch: int) -> None:
        self.store.write(self.result_table, batch, df)


class ForecastService(StreamJob):
    """Maintain a forecast of each asset's next signal, using the forecaster stored at ``layers_path``.

    Signals are never deleted, so the only state needed is each asset's latest window.
    """

    source = SPLIT_SIGNALS
    result_table = BatchTable("forecasts", keys=("asset",))
    window_table = BatchTable("windows", keys=("asset",))

    def __init__(self, spark: SparkSession, output: str, layers_path: str):
        super().__init__(spark, output)
        self._network = forecaster.load(FORECASTER_LAYERS.read(spark, layers_path))

    def write_batch(self, df: DataFrame, batch: int) -> None:
        signals_df = panel.drop_missing(df, ["signal_value"]).select(
            *panel.DAY_KEY, "signal_value"
        )
        if self.store.next_batch():
            stored_windows_df = panel.of_assets(
                self.store.read(self.window_table), signals_df
            )
            signals_df = signals_df.union(
                stored_windows_df.select(
                    "asset", F.inline(F.arrays_zip("dates", "values"))
                )
            )
        latest_df = slice_rows(signals_df.distinct(), tail=WINDOW_STEPS)
        windows_df = sequences.collect_ordered_arrays(
            latest_df, ["asset"], {"values": F.col("signal_value")}
        )
        windows_df = self.store.write(self.window_table, batch, windows_df)
        self.store.write(self.result_table, batch, self._forecast(windows_df))

    def _forecast(self, windows_df: DataFrame) -> DataFrame:
        """Forecast from each full window by treating it as a segment with a single unknown (null) target."""
        segments_df = windows_df.filter(F.size("dates") == WINDOW_STEPS).select(
            "asset",
            F.get("dates", 0).alias("first_date"),
            F.lit(0).alias("segment"),
            F.slice("dates", -1, 1).alias("dates"),
            F.array_append("values", F.lit(None).cast("double")).alias("values"),
        )
        return forecaster.forecast(
            segments_df, ["asset", "first_date"], self._network
        ).select(
            "asset",
            "first_date",
            F.col("trade_date").alias("last_date"),
            F.get("forecast", 0).alias("forecast"),
        )
