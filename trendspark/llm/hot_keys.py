"""Join rows to per-group values when the join key may be heavily skewed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_HOT_KEYS = 20_000


def skew_join(
    df: DataFrame,
    groups_df: DataFrame,
    join_key: str,
    count_col: str,
    max_hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Inner join ``df`` with ``groups_df``, which has one narrow row per key with its row count in ``count_col``.

    A key is hot if it has more than ``1 / max_hot_keys`` of the counted rows, so there are fewer than ``max_hot_keys``
    of them. Hot keys use a broadcast join, and only the remaining rows are shuffled. Adaptive query execution is
    not a substitute, because it cannot split a join that precedes or follows an aggregation on the same key.
    Both inputs are read more than once, so they should be materialized or cheap to recompute.
    """
    is_hot = (
        F.col(count_col)
        > (groups_df.agg(F.sum(count_col)).first()[0] or 0) // max_hot_keys
    )
    hot_groups = groups_df.filter(is_hot)
    remaining_df = df.join(
        F.broadcast(hot_groups.select(join_key)), join_key, "left_anti"
    )
    return df.join(F.broadcast(hot_groups), join_key).unionByName(
        remaining_df.join(groups_df.filter(~is_hot), join_key)
    )
