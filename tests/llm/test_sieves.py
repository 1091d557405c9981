"""Tests that Bloom filters reduce the data shuffled without changing results."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, edge_case_rows, with_conflicting_columns
from trendspark.llm.sieves import (
    MAX_FILTER_WORDS,
    replicate_rows,
    row_hash,
    bloom_filter_by_id,
)


@pytest.mark.parametrize("most_words", [1, MAX_FILTER_WORDS])
def test_replicate_rows_matches_plan_for_any_filter_size(
    spark, cluster_like, most_words
):
    rows = [(doc_id, "w" * doc_id) for doc_id in range(300)] + [
        (7, "other"),
        (None, "abc"),
        (None, "ab"),
        *edge_case_rows(),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows)).withColumn(
        "a.map", F.create_map(F.lit("key"), "doc_id")
    )
    copies = F.coalesce(F.length("text"), F.lit(1)) % 7
    plan_df = docs_df.select(
        "doc_id", row_hash().alias("row_key"), copies.alias("copies")
    )
    replicated_df = replicate_rows(docs_df, plan_df, row_hash(), most_words)
    expected = [
        (doc_id, text)
        for doc_id, text, *_ in rows
        for _ in range(1 if text is None else len(text) % 7)
    ]
    assert replicated_df.dtypes == docs_df.dtypes
    assert Counter(
        (row["doc_id"], row["text"]) for row in replicated_df.collect()
    ) == Counter(expected)


def test_nearly_all_rows_bypass_the_join(spark):
    docs_df = spark.range(20_000).toDF("doc_id")
    # No join key in this plan matches, so only rows that bypass the join are returned.
    plan_df = docs_df.select(
        "doc_id", F.lit(1).alias("row_key"), (F.col("doc_id") % 2).alias("copies")
    )
    assert 9_800 < replicate_rows(docs_df, plan_df, F.lit(0)).count() <= 10_000


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    docs_df = spark.range(20_000).toDF("doc_id")
    matched_ids = {
        row["doc_id"]
        for row in bloom_filter_by_id(
            docs_df, docs_df.filter("doc_id % 10 = 0")
        ).collect()
    }
    assert matched_ids >= set(range(0, 20_000, 10)) and len(matched_ids) < 3_000
    assert bloom_filter_by_id(docs_df, docs_df.limit(0)).isEmpty()
