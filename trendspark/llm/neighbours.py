"""Approximate Euclidean nearest neighbour search using hash-prefix forests, sharded by hash prefix.

Each vector is indexed once. Its hash prefix identifies its *cell*, and the prefix grows by one bit whenever the table
doubles. A cell too large for one *shard*, such as one with many identical vectors, is split into several by id. Each
query probes its nearest cells first, and the number of cells grows geometrically with each round. The current search
radius determines how far a query ascends in each forest and when it stops probing.
"""

import math
from collections.abc import Container, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendspark.llm.arrays import lengths_to_offsets
from trendspark.llm.prefix_forest import PrefixForest
from trendspark.llm.prefix_routing import PrefixRouter
from trendspark.llm.sorting import iter_key_runs
from trendspark.llm.vectors import to_matrix, usable_vectors
from trendspark.operators.partitioning import salted_join
from trendspark.sources.scratch import materialize

_CELL_KEYS = ["dimension", "cell"]
_SHARD_KEYS = [*_CELL_KEYS, "part"]
_INITIAL_PROBE_CELLS = 4
_PROBE_GROWTH_FACTOR = 4
_PROBABILITIES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class ForestSettings:
    """Search parameters. Each true neighbour is found with probability at least ``recall``; 1 gives an exact search.

    More trees reach that recall with fewer distance computations. ``shard_bytes`` is the approximate maximum
    size of a shard, including its trees.
    """

    recall: float = 0.95
    n_trees: int = 128
    shard_bytes: int = 96 << 20
    least_shards: int = 4
    seed: int = 0

    @property
    def step_recall(self) -> float:
        """Per-step recall target. Cell routing and forest search must both succeed, so each gets the square root."""
        return math.sqrt(self.recall)

    def shards_filled(self, n_vectors, dimension):
        """Estimate the fractional number of shards needed for ``n_vectors``. Accepts numbers or Columns."""
        return n_vectors * (8 * dimension + 12 * self.n_trees) / self.shard_bytes


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``. The score is the exact double-precision distance, ties are broken
    by smaller id, and a query never matches its own id. If there are fewer than ``k`` candidates, all are returned.
    Rows rejected by :func:`~trendspark.llm.vectors.usable_vectors` are excluded, duplicate rows count once,
    other columns are ignored, and empty input returns no rows. Distance is only defined between vectors of the
    same dimension, so each dimension is searched separately.
    """
    return _select_top_k(_probe_shards(vectors, queries, k, settings), k)


def measure_search_cost(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Measure the per-query cost of :func:`find_nearest_neighbours`.

    Returns ``n_shards`` (shards probed) and ``n_scored`` (exact distances computed). Run it on a few queries
    to check how well the settings suit a table.
    """
    probes_by_query = _probe_shards(vectors, queries, k, settings).groupBy("query_id")
    return probes_by_query.agg(
        F.count("*").alias("n_shards"), F.sum("n_scored").alias("n_scored")
    )


def _probe_shards(
    vectors: DataFrame, queries: DataFrame, k: int, settings: ForestSettings
) -> DataFrame:
    """Return one row per query and probed shard, with arrays of the neighbour ids and scores found there."""
    routers = _fit_routers(vectors, settings)
    vector_cells = materialize(_locate(vectors, routers), "vector-cells")
    n_parts = F.ceil(settings.shards_filled(F.count("*"), F.col("dimension"))).alias(
        "n_parts"
    )
    cell_stats = vector_cells.groupBy(_CELL_KEYS).agg(
        n_parts, F.min("length").alias("least"), F.max("length").alias("most")
    )
    cell_stats = materialize(cell_stats, "cells")
    dimension_stats = (
        cell_stats.groupBy("dimension")
        .agg(F.min("least"), F.max("most"), F.sum("n_parts"))
        .collect()
    )
    norm_ranges = {
        dimension: (min_norm, max_norm)
        for dimension, min_norm, max_norm, _ in dimension_stats
    }
    n_tasks = max(1, sum(n_shards for *_, n_shards in dimension_stats))
    max_cells = max((1 << router.n_bits for router in routers.values()), default=0)

    active_queries = usable_vectors(queries).withColumn(
        "radius", F.lit(None).cast("double")
    )
    results = None
    probe_slice = slice(0, _INITIAL_PROBE_CELLS)
    while True:
        routed = _route_queries(
            active_queries.repartition(n_tasks, "vec_id"),
            routers,
            norm_ranges,
            settings.step_recall,
            probe_slice,
        )
        routed = materialize(routed, "itineraries")
        if results is not None and routed.isEmpty():
            return results
        round_results = _search_shards(
            *_assign_shards(vector_cells, cell_stats, routed), n_tasks, k, settings
        )
        is_last_round = probe_slice.stop >= max_cells
        round_results = (
            round_results if is_last_round else materialize(round_results, "visits")
        )
        results = (
            round_results if results is None else results.unionByName(round_results)
        )
        if is_last_round:
            return results
        radii = (
            _select_top_k(results, k)
            .filter(F.col("rank") == k)
            .selectExpr("query_id AS vec_id", "score AS radius")
        )
        active_queries = routed.drop("cells", "radius").join(radii, "vec_id", "left")
        probe_slice = slice(probe_slice.stop, probe_slice.stop * _PROBE_GROWTH_FACTOR)


def _select_top_k(probe_results: DataFrame, k: int) -> DataFrame:
    candidates = probe_results.select(
        "query_id", F.inline(F.arrays_zip("vec_id", "score"))
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _assign_shards(
    vector_cells: DataFrame, cell_stats: DataFrame, routed: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Assign each vector in a probed cell to one ``part`` of it, and replicate the cell's queries to every part."""
    queries = routed.withColumn("cell", F.explode("cells")).drop("cells")
    probed_cells = cell_stats.select(*_CELL_KEYS, "n_parts").join(
        queries.select(_CELL_KEYS).distinct(), _CELL_KEYS, "left_semi"
    )
    vectors, queries = (
        salted_join(df, probed_cells, _CELL_KEYS, ["vec_id"])
        for df in (vector_cells, queries)
    )
    return (
        vectors.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("n_parts"))),
        queries.withColumn(
            "part", F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1))
        ),
    )


def _fit_routers(
    vectors: DataFrame, settings: ForestSettings
) -> dict[int, PrefixRouter]:
    """Fit one router per dimension, centred on the mean of the finite components.

    The largest vector dimension bounds the amount of data collected to the driver.
    """
    embedding = F.col("embedding").cast("array<double>")
    components = vectors.select(
        F.size(embedding).alias("dimension"),
        F.posexplode(embedding).alias("place", "value"),
    )
    means = (
        components.filter(F.abs("value") < math.inf)
        .groupBy("dimension", "place")
        .agg(F.avg("value"), F.count("*"))
    )
    routers = {}
    for dimension, rows in groupby(sorted(means.collect()), key=lambda row: row[0]):
        _, positions, centroid, counts = zip(*rows)
        if len(positions) == dimension:
            n_vectors = min(counts)
            finite_centroid = np.nan_to_num(centroid, posinf=0, neginf=0)
            n_cells = max(
                min(settings.least_shards, n_vectors),
                math.ceil(settings.shards_filled(n_vectors, dimension)),
            )
            routers[dimension] = PrefixRouter(
                finite_centroid, (n_cells - 1).bit_length(), settings.seed
            )
    return routers


def _locate(vectors: DataFrame, routers: Mapping[int, PrefixRouter]) -> DataFrame:
    """Return the usable vectors with their ``cell`` and ``length`` (distance from the centroid)."""

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for dimension, batch in _split_by_dimension(batches, routers):
            cells, norms = routers[dimension].locate(to_matrix(batch["embedding"]))
            yield batch.append_column("cell", pa.array(cells)).append_column(
                "length", pa.array(norms)
            )

    schema = "vec_id bigint, embedding array<double>, dimension int, cell bigint, length double"
    return usable_vectors(vectors).mapInArrow(assign_cells, schema)


def _route_queries(
    queries: DataFrame,
    routers: Mapping[int, PrefixRouter],
    norm_ranges: Mapping[int, tuple[float, float]],
    recall: float,
    probe_slice: slice,
) -> DataFrame:
    """Add the ``cells`` in ``probe_slice`` of each query's probe sequence, dropping queries with none left.

    A query's ``radius``, once known, limits the length of its probe sequence.
    """

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for dimension, batch in _split_by_dimension(batches, norm_ranges):
            router = routers[dimension]
            norm_range = norm_ranges[dimension]
            chunk_size = max(1, _PROBABILITIES_PER_BATCH >> router.n_bits)
            for chunk in (
                batch[start : start + chunk_size]
                for start in range(0, len(batch), chunk_size)
            ):
                radii = chunk["radius"].fill_null(math.inf).to_numpy()
                plans = zip(
                    *router.itinerary(
                        to_matrix(chunk["embedding"]), radii, norm_range, recall
                    )
                )
                yield chunk.append_column(
                    "cells",
                    _to_list_array(
                        [order[:n_probes][probe_slice] for order, n_probes in plans]
                    ),
                )

    schema = queries.withColumn("cells", F.lit(None).cast("array<bigint>")).schema
    return queries.mapInArrow(route_batches, schema).filter(F.size("cells") > 0)


def _search_shards(
    vectors: DataFrame,
    queries: DataFrame,
    n_tasks: int,
    k: int,
    settings: ForestSettings,
) -> DataFrame:
    """Search each shard that has queries. A task builds one forest at a time and streams its queries through it."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, runs in groupby(
            iter_key_runs(batches, *_SHARD_KEYS, "asks"), key=lambda run: run[0][:-1]
        ):
            vector_batches, forest = [], None
            for (*_, is_query), batch in runs:
                if not is_query:
                    vector_batches.append(batch)
                elif forest or vector_batches:
                    forest = forest or _build_forest(
                        pa.concat_batches(vector_batches), settings
                    )
                    vector_batches = []
                    yield _query_forest(forest, batch, k, settings.step_recall)

    columns = [*_SHARD_KEYS, "vec_id", "embedding"]
    return (
        vectors.select(*columns, F.lit(0).alias("asks"))
        .unionByName(
            queries.select(*columns, F.lit(1).alias("asks"), "radius"),
            allowMissingColumns=True,
        )
        .repartitionById(n_tasks, (sum(map(F.col, _SHARD_KEYS)) % n_tasks).cast("int"))
        .sortWithinPartitions(*_SHARD_KEYS, "asks", "vec_id")
        .mapInArrow(
            search_partition,
            "query_id bigint, vec_id array<bigint>, score array<double>, n_scored bigint",
        )
    )


def _build_forest(batch: pa.RecordBatch, settings: ForestSettings) -> PrefixForest:
    return PrefixForest(
        batch["vec_id"].to_numpy(),
        to_matrix(batch["embedding"]),
        settings.n_trees,
        settings.seed,
    )


def _query_forest(
    forest: PrefixForest, queries: pa.RecordBatch, k: int, recall: float
) -> pa.RecordBatch:
    radii = queries["radius"].fill_null(math.inf).to_pylist()
    query_args = zip(
        to_matrix(queries["embedding"]), queries["vec_id"].to_numpy(), radii
    )
    ids, distances, n_scored = zip(
        *(
            forest.search(query, query_id, k, recall, radius)
            for query, query_id, radius in query_args
        )
    )
    results = {
        "vec_id": _to_list_array(ids),
        "score": _to_list_array(distances),
        "n_scored": pa.array(n_scored),
    }
    return pa.record_batch({"query_id": queries["vec_id"]} | results)


def _split_by_dimension(
    batches: Iterable[pa.RecordBatch], known_dimensions: Container[int]
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        dimensions = batch["dimension"].to_numpy()
        for dimension in np.unique(dimensions).tolist():
            if dimension in known_dimensions:
                yield dimension, batch.filter(dimensions == dimension)


def _to_list_array(arrays: list[np.ndarray]) -> pa.Array:
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(array) for array in arrays]).astype(np.int32),
        np.concatenate(arrays),
    )
