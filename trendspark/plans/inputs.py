"""Query helpers for loading cleaned inputs from a data directory and running jobs on it."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from trendspark.operators import panel
from trendspark.operators.market import Market
from trendspark.sources.scratch import create_scratch_folder
from trendspark.sources.tables import DAILY_RETURNS, InputTable


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned observations: one finite return per asset and date."""
    return panel.histories(DAILY_RETURNS.load(spark, data_dir))


def load_calendar_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the observations with their trading calendar index."""
    return panel.observations_on_calendar(DAILY_RETURNS.load(spark, data_dir))


def market(spark: SparkSession, data_dir: str) -> Market:
    """Load the returns feed and its trading calendar as a :class:`Market`."""
    return Market(DAILY_RETURNS.load(spark, data_dir))


def run_job(
    job: Callable[..., DataFrame],
    spark: SparkSession,
    data_dir: str,
    *input_tables: InputTable,
    **options
) -> DataFrame:
    """Run a job on input tables in ``data_dir``, writing its output to a scratch directory."""
    paths = (table.path(data_dir) for table in input_tables)
    return job(
        spark, *paths, output=create_scratch_folder(spark, job.__name__), **options
    )
