"""The input tables and their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trendspark.sources.filesystem import join_path


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a stored table or has a different type."""


@dataclass(frozen=True)
class InputTable:
    """A Parquet input table, stored as ``<name>.parquet`` in a data directory."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        """Return the table's path within ``data_dir``."""
        return join_path(data_dir, f"{self.name}.parquet")

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table lazily from ``data_dir``, without schema inference."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the table from ``path`` after validating the stored schema.

        Spark fills declared columns that are missing from the files with nulls, so without validation
        a job pointed at the wrong directory would overwrite valid outputs with empty ones.
        """
        actual_types = _column_types(spark.read.parquet(path).schema)
        df = spark.read.schema(self.schema).parquet(path)
        mismatches = [
            f"{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
            for column, expected_type in _column_types(df.schema).items()
            if actual_types.get(column) != expected_type
        ]
        if mismatches:
            raise SchemaMismatchError(
                f"{path} is not a {self.name} table: {'; '.join(mismatches)}"
            )
        return df

    def stream(
        self, spark: SparkSession, path: str, max_files: int | None = None
    ) -> DataFrame:
        """Stream Parquet files from a directory, with at most ``max_files`` per micro-batch."""
        reader = spark.readStream.schema(self.schema)
        if max_files is not None:
            reader = reader.option("maxFilesPerTrigger", max_files)
        return reader.parquet(path)


def _column_types(schema: StructType) -> dict[str, str]:
    # Ignore the _ntz suffix: whether Parquet timestamps are inferred as timestamp_ntz depends on a session setting.
    return {
        field.name: field.dataType.simpleString().removesuffix("_ntz")
        for field in schema
    }


DAILY_RETURNS = InputTable(
    "daily_returns",
    "record_id bigint, asset string, trade_date date, ret double, received_at timestamp_ntz",
)
ASSET_LIST = InputTable(
    "asset_list", "asset string, asset_class string, description string"
)
PANEL_LINES = InputTable("panel_lines", "file_id bigint, line_no int, line_text string")
SPLIT_SIGNALS = InputTable(
    "split_signals", "asset string, trade_date date, split string, signal_value double"
)
LINKED_SIGNALS = InputTable("linked_signals", SPLIT_SIGNALS.schema)
HOLDOUT_SCORES = InputTable(
    "holdout_scores",
    "run_id bigint, asset string, trade_date date, label int, score double",
)
SEARCH_RESULTS = InputTable(
    "search_results",
    "search_id bigint, penalty string, alpha double, l1_ratio double, fold int, "
    "accuracy double, auc double",
)
FEATURE_ROWS = InputTable(
    "feature_table",
    "asset string, trade_date date, nr_1 double, nr_21 double, nr_63 double, nr_126 double, nr_252 double",
)
LOGISTIC_MODELS = InputTable(
    "logistic_models",
    "model_id bigint, asset string, means array<double>, scales array<double>, "
    "coefs array<double>, intercept double",
)
LSTM_CLASSIFIERS = InputTable(
    "lstm_classifiers",
    "model_id bigint, asset string, units int, kernel array<double>, recurrent array<double>, "
    "bias array<double>, out_weights array<double>, out_bias double",
)
FORECASTER_LAYERS = InputTable(
    "forecaster_layers",
    "layer_no bigint, units int, kernel array<double>, recurrent array<double>, bias array<double>",
)
