"""Filter and replicate documents based on narrow id tables, while shuffling as little text as possible.

Document ids are stored in a blocked Bloom filter, represented as a table of 64-bit words. It has at most ``max_words``
rows, so it can always be broadcast, and it has no false negatives. Ambiguous rows are resolved with a regular join.
An undersized filter therefore shuffles more rows (all of them in the worst case) but does not change the result.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendspark.sources.scratch import materialize

MAX_FILTER_WORDS = 1 << 19

_IDS_PER_WORD = 8
_BITS_PER_ID = 4
# Each copy count below this threshold gets its own Bloom filter; all other counts share one.
_HIGH_COPY_THRESHOLD = 4


def row_hash() -> Column:
    """Hash all columns to distinguish rows with the same id."""
    return F.xxhash64("text", F.to_json(F.struct("*").dropFields("text")))


def bloom_filter_by_id(
    docs: DataFrame, ids: DataFrame, max_words: int = MAX_FILTER_WORDS
) -> DataFrame:
    """Return all rows whose ``doc_id`` is in ``ids``, plus a few false positives, without shuffling ``docs``.

    ``ids`` is read twice.
    """
    probed = _probe_bloom_filter(
        docs, ids.select("doc_id", F.lit(0).alias("kind")), 1, F.lit(0), max_words
    )
    return probed.filter(F.size("kinds") > 0).select("row.*")


def replicate_rows(
    docs: DataFrame, plan: DataFrame, row_key: Column, max_words: int = MAX_FILTER_WORDS
) -> DataFrame:
    """Repeat each row of ``docs`` the number of times specified in ``plan``, preserving all columns.

    The plan must have ``doc_id``, ``row_key`` and ``copies`` for every row, including those with zero copies, and
    should be materialized. An id that matches the Bloom filter of only one copy count must have that count, so its
    rows need no shuffle. Rows with the same id and key are interchangeable. Null is treated as a regular id.
    """
    id_kinds = plan.select(
        "doc_id", F.least("copies", F.lit(_HIGH_COPY_THRESHOLD)).alias("kind")
    )
    probed = _probe_bloom_filter(
        docs, id_kinds, _HIGH_COPY_THRESHOLD + 1, row_key, max_words
    )
    first_kind = F.get("kinds", 0)
    is_resolved = (F.size("kinds") == 1) & (first_kind < _HIGH_COPY_THRESHOLD)
    resolved = probed.filter(is_resolved & (first_kind > 0)).select(
        "row", first_kind.alias("copies")
    )

    join_key = F.struct("doc_id", "row_key").alias("key")
    copy_counts = (
        plan.filter(F.col("copies") > 0)
        .groupBy(join_key)
        .agg(F.sum("copies").alias("copies"))
    )
    joined = (
        probed.filter(~is_resolved)
        .select(join_key, "row")
        .dropDuplicates(["key"])
        .join(copy_counts, "key")
        .drop("key")
    )
    return (
        resolved.unionByName(joined)
        .select("row", F.explode(F.sequence(F.lit(1), "copies")))
        .select("row.*")
    )


def _probe_bloom_filter(
    docs: DataFrame, ids: DataFrame, n_kinds: int, row_key: Column, max_words: int
) -> DataFrame:
    """Build one Bloom filter per ``kind`` in ``ids`` and probe them with ``docs``.

    Returns ``doc_id``, ``row_key``, the original ``row`` and the matching ``kinds``, which may include false positives.
    """
    n_words = min(max_words, ids.count() // _IDS_PER_WORD + 1)
    id_hash = F.xxhash64("doc_id")
    one = F.lit(1).cast("long")
    bit_positions = (
        F.shiftright(id_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_ID)
    )
    bloom_columns = {
        "word": F.pmod(F.shiftright(id_hash, 6 * _BITS_PER_ID), F.lit(n_words)),
        "bits": reduce(
            lambda a, b: a.bitwiseOR(b),
            (F.call_function("shiftleft", one, pos) for pos in bit_positions),
        ),
    }
    bits = F.col("bits")
    filter_names = {kind: f"sieve{kind}" for kind in range(n_kinds)}
    agg_exprs = (
        F.bit_or(F.when(F.col("kind") == kind, bits)).alias(name)
        for kind, name in filter_names.items()
    )
    filter_words = materialize(
        ids.withColumns(bloom_columns).groupBy("word").agg(*agg_exprs), "sieve"
    )

    doc_id = F.col("doc_id").cast(ids.schema["doc_id"].dataType)
    rows = docs.select(
        doc_id, row_key.alias("row_key"), F.struct("*").alias("row")
    ).withColumns(bloom_columns)
    matches = F.array(
        *(
            F.when(F.col(name).bitwiseAND(bits) == bits, kind)
            for kind, name in filter_names.items()
        )
    )
    kinds = F.array_compact(matches).alias("kinds")
    return rows.join(F.broadcast(filter_words), "word").select(
        "doc_id", "row_key", "row", kinds
    )
