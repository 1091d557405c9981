"""Per-asset signal states stored as table rows, for incremental jobs that process a few days at a time."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.models.arrow_lists import to_arrays, to_lists, with_computed_columns
from trendspark.models.kernels.running_signals import SignalTracker

_MEASURES = ("price", "sigma", "trend")
_ASSETS_PER_BATCH = 256


def advance_states(assets: DataFrame, tracker: SignalTracker) -> DataFrame:
    """Update each asset's ``state`` (initially null) from its ``days`` array of ``trade_date`` and ``ret``.

    Replaces the state and adds ``price``, daily ``sigma`` and ``trend`` to each element of ``days``.
    """

    def advance_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        days = to_arrays(batch["trade_date"].cast(pa.list_(pa.int32())))
        states, measures = zip(
            *map(
                tracker.advance,
                batch["state"].to_pylist(),
                days,
                to_arrays(batch["ret"]),
            )
        )
        return [pa.array(states, pa.binary()), *map(to_lists, zip(*measures))]

    asset_arrays = assets.select("*", "days.trade_date", "days.ret").drop("days")
    schema = ", ".join(
        ["state binary", *(f"{name} array<double>" for name in _MEASURES)]
    )
    updated = with_computed_columns(
        asset_arrays,
        asset_arrays.drop("state").columns,
        schema,
        advance_batch,
        _ASSETS_PER_BATCH,
    )
    fields = "trade_date", "ret", *_MEASURES
    return updated.withColumn("days", F.arrays_zip(*fields)).drop(*fields)
