"""Input datasets for the model jobs. The ``returns`` path may point to a feed or a signal store."""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendspark.functions.numeric import finite_or_null
from trendspark.jobs.signal_store import SignalStore, open_market
from trendspark.operators import features, panel, splits, strategy
from trendspark.operators.market import AssetFilter
from trendspark.operators.reshape import drop_nulls_without_pushdown
from trendspark.operators.series import CALENDAR_CLOCK
from trendspark.operators.signals import STANDARD_RULE, TrendRule
from trendspark.operators.splits import N_FOLDS, TEST, TRAIN, TRAIN_FRACTION
from trendspark.operators.strategy import SAME_DAY
from trendspark.sources.filesystem import join_path
from trendspark.sources.outputs import Outputs
from trendspark.sources.tables import ASSET_LIST, SPLIT_SIGNALS


@dataclass(frozen=True)
class StudyDesign:
    """Asset selection, labelling rule and train/test split settings for a model job.

    Assets are filtered by exact code, by their ``asset_class`` in the table at ``asset_list``, or by both.
    All assets are included by default. The calendar always comes from the full feed, so an asset's
    features do not depend on the selection.
    """

    codes: tuple[str, ...] = ()
    asset_class: str | None = None
    asset_list: str | None = None
    train_share: Fraction = TRAIN_FRACTION
    n_folds: int = N_FOLDS
    rule: TrendRule = STANDARD_RULE

    def __post_init__(self):
        if (self.asset_class is None) != (self.asset_list is None):
            raise ValueError(
                "give an asset class together with the asset list that defines it"
            )
        if not 0 < self.train_share < 1 or self.n_folds < 1:
            raise ValueError(
                "the training share must lie between 0 and 1, and there must be a fold"
            )

    def chosen(
        self, df: DataFrame, asset_filter: AssetFilter = panel.of_assets
    ) -> DataFrame:
        """Filter a DataFrame keyed by asset and date to the selected assets."""
        if self.codes:
            df = df.filter(F.col("asset").isin(*self.codes))
        if self.asset_list:
            listings_df = ASSET_LIST.read(df.sparkSession, self.asset_list)
            df = asset_filter(
                df, listings_df.filter(F.col("asset_class") == self.asset_class)
            )
        return df


ALL_ASSETS = StudyDesign()


def write_feature_table(
    spark: SparkSession, returns: str, output: str, rule: TrendRule = STANDARD_RULE
) -> DataFrame:
    """Write the classifiers' ``feature_table``, overwriting any existing one."""
    features_df = features.build_labelled_features(
        open_market(spark, returns).signals(rule)
    )
    return Outputs(spark, output).write("feature_table", features_df)


def export_signals(
    spark: SparkSession,
    returns: str,
    output: str,
    train_share: Fraction = TRAIN_FRACTION,
    rule: TrendRule = STANDARD_RULE,
) -> DataFrame:
    """Export the trend rule's positions as the forecasters' train and test inputs.

    All assets are split on the same date of the feed's calendar, and signals are not reset at the split. A single
    write overwrites both partitions, ``signals/part=train`` and ``signals/part=test``.
    """
    market = open_market(spark, returns)
    positions_df = market.signals(rule).withColumnRenamed("position", "signal_value")
    dates_df = splits.split_pooled_dates(market.dates, train_share).withColumnRenamed(
        "pooled_split", "split"
    )
    valid_df = drop_nulls_without_pushdown(
        positions_df.withColumn("signal_value", finite_or_null("signal_value")),
        ["signal_value"],
    )
    export_df = valid_df.join(F.broadcast(dates_df), "trade_date")
    export_df = export_df.select(*panel.DAY_KEY, "split", "signal_value")
    signals_path = join_path(output, "signals")
    writer = export_df.withColumn("part", F.col("split")).write.option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(signals_path, mode="overwrite", partitionBy="part")
    partition_paths = [
        join_path(signals_path, f"part={split}") for split in (TRAIN, TEST)
    ]
    for path in partition_paths:
        # Write an empty table for any split with no rows so that downstream reads don't fail.
        spark.createDataFrame([], SPLIT_SIGNALS.schema).write.parquet(
            path, mode="ignore"
        )
    return spark.read.schema(SPLIT_SIGNALS.schema).parquet(*partition_paths)


class ModelRun:
    """Context for a restartable model job: market data, outputs and persisted ``features`` with their splits.

    With ``against_rule``, the job also needs the full feed's rule portfolio. Unless the input is a signal store,
    ``signals`` is then persisted first so that the trend is computed once for both the labels and the portfolio.
    """

    def __init__(
        self,
        spark: SparkSession,
        returns: str,
        output: str,
        settings: object,
        design: StudyDesign = ALL_ASSETS,
        against_rule: bool = False,
    ):
        self.design = design
        self.market = open_market(spark, returns)
        input_paths = [returns, design.asset_list] if design.asset_list else [returns]
        self.outputs = Outputs.resume(spark, output, input_paths, (settings, design))
        self.features = self.outputs.once(
            "features", lambda: self._split_features(against_rule)
        )

    def rule_portfolio(self) -> DataFrame:
        """Get the daily returns of the same-day trend portfolio of all assets, persisted as ``rule_portfolio``."""
        return self.outputs.once(
            "rule_portfolio",
            lambda: strategy.portfolio_returns(
                self._signals(), self.market.dates, [SAME_DAY]
            ),
        )

    def _signals(self) -> DataFrame:
        def build_signals() -> DataFrame:
            exposures_df = self.market.exposures([SAME_DAY], self.design.rule)
            clock_cols = CALENDAR_CLOCK.tick, CALENDAR_CLOCK.last
            return exposures_df.select(
                *panel.DAY_KEY, *clock_cols, "ret", "trend", SAME_DAY.exposure_column
            )

        return (
            build_signals()
            if isinstance(self.market, SignalStore)
            else self.outputs.once("signals", build_signals)
        )

    def _split_features(self, against_rule: bool) -> DataFrame:
        design = self.design
        signals_df = (
            design.chosen(self._signals())
            if against_rule
            else self.market.signals(design.rule, design.chosen)
        )
        return splits.with_asset_split(
            features.build_labelled_features(signals_df),
            design.train_share,
            design.n_folds,
        )
