"""Test helper for capturing the query plans of a job's writes."""

from contextlib import contextmanager
from unittest import mock

from pyspark.sql import DataFrameWriter


@contextmanager
def written_plans():
    """Capture the formatted physical plan of every DataFrame written inside the ``with`` block."""
    original_init = DataFrameWriter.__init__
    plans = []

    def patched_init(writer, df):
        plans.append(
            df.sparkSession._jvm.PythonSQLUtils.explainString(
                df._jdf.queryExecution(), "formatted"
            )
        )
        original_init(writer, df)

    with mock.patch.object(DataFrameWriter, "__init__", patched_init):
        yield plans
