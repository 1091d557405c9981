"""Mix sources to target weights using systematic sampling.

Each document in a source has an expected copy count of ``target / source_size``. The cumulative sum of these
counts, shifted by one random offset per source, gives each document an interval, and the document is sampled
once per integer in that interval. This rounds each expected count up or down without bias. Because documents
are sorted by size, a source deviates from its target by less than the size of its longest document.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendspark.llm.hot_keys import skew_join
from trendspark.llm.prefix_sums import with_exclusive_prefix_sum
from trendspark.llm.sieves import replicate_rows, row_hash
from trendspark.sources.scratch import materialize

Weighting = Callable[[DataFrame], DataFrame]
"""A transform that adds a ``weight`` column to a DataFrame with one row per ``source``."""


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def cycled_weights(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to sources sorted by code point, with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = with_exclusive_prefix_sum(
            sources, [F.asc_nulls_last("source")], F.lit(1), "place"
        )
        weight_array = F.lit([float(weight) for weight in weights])
        return ranked.withColumn(
            "weight", F.get(weight_array, (F.col("place") % len(weights)).cast("int"))
        ).drop("place")

    return add_weights


def named_weights(weights: Mapping[str, float], others: float = 0.0) -> Weighting:
    """Assign weights by source name, defaulting to ``others`` for unlisted and null sources."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_map = F.create_map(
            *(
                F.lit(item)
                for name, weight in weights.items()
                for item in (name, float(weight))
            )
        )
        return sources.withColumn(
            "weight",
            F.coalesce(F.try_element_at(weight_map, "source"), F.lit(float(others))),
        )

    return add_weights


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    budget_share: float = 1.0,
    max_repeats: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times to sample each document.

    The budget, ``budget_share`` of the total word count, is split across sources by weight. Each target is capped
    at ``max_repeats`` times the source's size, and the excess is redistributed. Returns, per input row: ``doc_id``,
    ``size`` in words, ``source_size``, the source's ``target``, ``taken`` (words sampled), ``copies`` and ``source``.

    A null text has size 0, and null is treated as a separate source. Sources with no words or zero weight get no
    copies. Duplicate rows and rows with a null id are planned like any other row; other columns are ignored.
    The plan is deterministic for given rows and seed, and empty input returns no rows.
    """
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return _plan_copies(
        materialize(sizes, "document-sizes"), weighting, budget_share, max_repeats, seed
    )


def mix_documents(
    docs: DataFrame,
    weighting: Weighting,
    budget_share: float = 1.0,
    max_repeats: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Resample the rows of ``docs`` according to :func:`plan_mix`, preserving all columns.

    Planning uses only ids and sizes, and texts are replicated without a shuffle wherever
    :mod:`~trendspark.llm.sieves` allows. Rows that share an id are distinguished by a content hash.
    """
    row_key = row_hash()
    sizes = docs.select(
        "doc_id",
        "source",
        word_count(F.col("text")).alias("size"),
        row_key.alias("row_key"),
    )
    plan = _plan_copies(
        materialize(sizes, "document-sizes"), weighting, budget_share, max_repeats, seed
    )
    return replicate_rows(
        docs,
        materialize(plan.select("doc_id", "row_key", "copies"), "mix-plan"),
        row_key,
    )


def _plan_copies(
    sizes: DataFrame,
    weighting: Weighting,
    budget_share: float,
    max_repeats: float,
    seed: int,
) -> DataFrame:
    id_cols = [name for name in sizes.columns if name not in ("source", "size")]
    sort_keys = ["source", "size", F.xxhash64(F.lit(seed), "doc_id"), *id_cols]
    ranked = with_exclusive_prefix_sum(sizes, sort_keys, F.lit(1), "rank")
    source_stats = ranked.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.min("rank").alias("first_rank"),
        F.count("*").alias("n_docs"),
    )
    sources = _with_targets(
        materialize(weighting(source_stats), "sources"), budget_share, max_repeats
    )
    # Wrap the join key in a struct to make the join null-safe.
    join_key = {"key": F.struct("source")}
    joined = skew_join(
        ranked.withColumns(join_key),
        sources.withColumns(join_key).drop("source"),
        "key",
        "n_docs",
    )

    rate = F.least(
        F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)),
        F.lit(float(max_repeats)),
    )
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 20)) / (1 << 20)
    # The sampling rate is constant within a source, so its prefix sum is a multiple of the rank. Only the
    # fractional part is summed; otherwise rounding error could add a copy beyond the cap.
    position = F.col("rank") - F.col("first_rank")
    fraction = rate - F.floor(rate)
    copies = (
        F.floor(rate)
        + F.floor((position + 1) * fraction + offset)
        - F.floor(position * fraction + offset)
    )
    return joined.select(
        *id_cols,
        "size",
        "source_size",
        "target",
        (copies * F.col("size")).alias("taken"),
        copies.alias("copies"),
        "source",
    )


def _with_targets(
    sources: DataFrame, budget_share: float, max_repeats: float
) -> DataFrame:
    """Add ``target`` by water-filling: redistribute the excess budget of capped sources to uncapped ones by weight."""
    cap = F.col("source_size") * float(max_repeats)
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= cap
        remaining_budget = budget_share * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0.0)
        )
        next_estimate = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_estimate is None or next_estimate <= words_per_weight:
            return sources.withColumn("target", F.least(weight * words_per_weight, cap))
        words_per_weight = next_estimate
