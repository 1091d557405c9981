"""Tests for per-source mixing targets and systematic sampling."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.brute_force.formulas import group_rows
from tests.comparing import collect_rows
from tests.llm.corpus import documents, edge_case_rows, with_conflicting_columns
from trendspark.llm.mixing import cycled_weights, mix_documents, named_weights, plan_mix
from trendspark.llm.prefix_sums import with_exclusive_prefix_sum


def make_rows_with_sizes(sizes_by_source):
    pairs = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    return [
        (doc_id, "w " * size, source) for doc_id, (source, size) in enumerate(pairs)
    ]


def test_prefix_sum_spans_partitions_and_batches(spark, cluster_like, spark_settings):
    with spark_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        totals = with_exclusive_prefix_sum(
            spark.range(500).repartition(4), ["id"], F.col("id"), "before"
        ).collect()
    assert sorted(map(tuple, totals)) == [(i, i * (i - 1) // 2) for i in range(500)]


def test_redistributes_excess_until_no_target_exceeds_its_cap(spark, cluster_like):
    sizes = {
        "B": [10, 0],
        "a": [20] * 4,
        "b": [1, 2, 3, 4] * 70,
        "é": [5] * 22,
        None: [100],
    }
    plan = group_rows(
        collect_rows(
            plan_mix(
                documents(spark, make_rows_with_sizes(sizes)), cycled_weights([1, 2, 3])
            )
        ),
        "source",
    )
    # The budget is 1000 words and "B" is capped at 30. Redistributing its excess pushes "a" over its cap of 240,
    # so the other three sources split the remaining 730 in a 3:1:2 ratio.
    targets = {"B": 30, "a": 240, "b": 365, "é": 730 / 6, None: 730 / 3}
    for source, rows in plan.items():
        rate = targets[source] / sum(sizes[source])
        assert [row["target"] for row in rows] == pytest.approx(
            [targets[source]] * len(sizes[source])
        )
        assert {row["source_size"] for row in rows} == {sum(sizes[source])}
        assert {row["copies"] for row in rows} <= {math.floor(rate), math.ceil(rate)}
        assert abs(sum(row["copies"] for row in rows) - rate * len(rows)) < 1
        assert abs(sum(row["taken"] for row in rows) - targets[source]) < max(
            sizes[source]
        )


def test_sampling_rate_is_independent_of_document_length(spark):
    docs = documents(
        spark, make_rows_with_sizes({f"site{i}": [1, 5, 25] for i in range(1000)})
    )
    by_size = group_rows(
        collect_rows(plan_mix(docs, cycled_weights([1]), budget_share=0.4)), "size"
    )
    assert [
        np.mean([row["copies"] for row in rows]) for rows in by_size.values()
    ] == pytest.approx([0.4] * 3, abs=0.05)


def test_mix_replicates_rows_as_planned_regardless_of_partitioning(spark):
    rows = (
        make_rows_with_sizes({"news": range(40), "spam": range(9)})
        + edge_case_rows()
        + [(902, "another text", "news")]
    )
    docs = with_conflicting_columns(documents(spark, rows))
    weights = named_weights({"web": 500, "spam": 0}, others=20)
    planned_copies = Counter()
    for row in plan_mix(docs, weights).collect():
        planned_copies[row["doc_id"], row["source"]] += row["copies"]
    mixed = mix_documents(docs.repartition(5), weights)
    assert mixed.dtypes == docs.dtypes and set(mixed.collect()) <= set(docs.collect())
    assert (
        Counter((row["doc_id"], row["source"]) for row in mixed.collect())
        == +planned_copies
    )
    assert {source for _, source in +planned_copies} == {"web", "news", "Ünï"}
