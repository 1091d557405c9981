"""Tests for encoding, token files and sequence packing, using full-text tokenization as the reference."""

import json
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from tokenizers import Tokenizer

from tests.comparing import collect_rows
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from trendspark.llm import bin_search, packing, token_files
from trendspark.llm.tokenizing import CachingEncoder, vocabulary_path

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r,.'aZ7é-  \u0085　́İΣ日\x00\x1c",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
    "\U0001f600",
]


def reference_token_ids(vocabulary, texts, eos_id):
    tokenizer = Tokenizer.from_file(vocabulary_path(vocabulary))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for text in texts
    ]


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize(
    ("vocabulary", "prefix_space"),
    [(BYTE_BPE, False), (WORD_BPE, False), (BYTE_BPE, True)],
)
def test_caching_encoder_matches_full_text_tokenization(vocabulary, prefix_space):
    config = json.loads(Path(vocabulary_path(vocabulary)).read_text())
    if prefix_space:
        config["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer = Tokenizer.from_str(json.dumps(config))
    encoder = CachingEncoder(json.dumps(config), memo_bytes=2000)

    @settings(max_examples=400, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
            min_size=1,
            max_size=6,
        )
    )
    def assert_matches_tokenizer(texts):
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected

    assert_matches_tokenizer()


def test_token_files_round_trip_in_id_order(spark, tmp_path, cluster_like):
    rows = [(i * 37 % 101, generate_text(i, i)) for i in range(101)] + edge_case_rows()
    path = str(tmp_path / "tokens")
    token_files.write_token_files(
        with_conflicting_columns(documents(spark, rows)),
        path,
        vocabulary_path(BYTE_BPE),
        0,
    )

    rows.sort(key=lambda row: (row[0] is not None, row[0]))
    expected = list(
        zip(
            [row[0] for row in rows],
            reference_token_ids(BYTE_BPE, [row[1] for row in rows], 0),
        )
    )
    files = sorted(Path(path).glob("*.orc"))
    assert len(files) > 1
    assert [
        (row["doc_id"], row["ids"])
        for file in files
        for row in orc.read_table(file).to_pylist()
    ] == expected

    starts = accumulate((len(ids) for _, ids in expected), initial=0)
    manifest_df = token_files.build_token_manifest(
        token_files.read_token_files(spark, path)
    ).orderBy("start")
    assert [tuple(row) for row in manifest_df.collect()] == [
        (doc_id, start, len(ids), zlib.crc32(as_bytes(ids)))
        for (doc_id, ids), start in zip(expected, starts)
    ]


def test_id_lookup_prunes_non_matching_row_groups(spark, tmp_path, spark_settings):
    path = str(tmp_path / "tokens")
    layout = token_files.OrcLayout(stripe_bytes=1000, rows_per_index_entry=1000)
    docs_df = spark.range(0, 20_000, 2).selectExpr(
        "id AS doc_id", "md5(string(id)) AS text"
    )
    with spark_settings({"spark.sql.shuffle.partitions": "1"}):
        token_files.write_token_files(
            docs_df, path, vocabulary_path(BYTE_BPE), 0, layout
        )
    (file,) = Path(path).glob("*.orc")
    assert orc.ORCFile(file).nstripes > 4

    def count_scanned_rows(doc_ids):
        result_df = token_files.read_token_files(spark, path, doc_ids)
        assert [row["doc_id"] for row in result_df.collect()] == [
            doc_id for doc_id in doc_ids if doc_id % 2 == 0
        ]
        scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert count_scanned_rows([5000]) <= 1024
    # The missing ID is within a row group's min/max range, so only the Bloom filter can rule it out.
    assert count_scanned_rows([5001]) == 0
    with spark_settings({"spark.sql.files.maxPartitionBytes": "40000"}):
        partition_ids_df = (
            token_files.read_token_files(spark, path)
            .selectExpr("spark_partition_id()")
            .distinct()
        )
        assert partition_ids_df.count() > 2


def test_swaps_use_fewer_bins_than_best_fit_decreasing():
    sizes = np.array([4, 4, 3, 3, 3, 3] * 20)
    assert bin_search.best_fit_decreasing(sizes, 10).max() + 1 == 47
    assert bin_search.pack_items(sizes, 10).max() + 1 == 40


def test_swaps_two_items_for_one():
    sizes = np.array([11, 4, 4, 9, 6, 6, 12, 8])
    initial_bins = np.array([0, 0, 0, 1, 1, 2, 2, 3])
    assert sorted(
        np.bincount(bin_search.improve_by_swaps(sizes, initial_bins, 20), sizes, 4)
    ) == [0, 20, 20, 20]


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(st.integers(1, 12), min_size=1, max_size=8))
def test_optimum_is_between_lower_bound_and_packed_bin_count(sizes):
    packings = {()}
    for size in sizes:
        placements = (
            (bins, index) for bins in packings for index in range(len(bins) + 1)
        )
        candidates = (
            (*bins[:index], (*bins, 0)[index] + size, *bins[index + 1 :])
            for bins, index in placements
        )
        packings = {tuple(sorted(bins)) for bins in candidates if max(bins) <= 12}
    optimum = min(map(len, packings))
    bin_loads = np.bincount(bin_search.pack_items(np.array(sizes), 12), sizes)
    assert 0 < bin_loads.min() and bin_loads.max() <= 12
    assert (
        bin_search.bin_count_lower_bound(np.array(sizes), 12)
        <= optimum
        <= len(bin_loads)
        <= optimum + 1
    )


def test_packed_sequences_contain_every_piece_without_gaps(spark):
    rows = [
        (doc_id, generate_text(doc_id, doc_id % 60)) for doc_id in range(400)
    ] + edge_case_rows()
    capacity = 128
    docs_df = with_conflicting_columns(documents(spark, rows))
    pieces_df = packing.split_into_pieces(
        docs_df, vocabulary_path(WORD_BPE), 1, capacity
    )
    packed_df = packing.pack_pieces(pieces_df, capacity, pieces_per_shard=400)

    expected = Counter(
        (row[0], start // capacity, start, as_bytes(ids[start : start + capacity]))
        for row, ids in zip(
            rows, reference_token_ids(WORD_BPE, [row[1] for row in rows], 1)
        )
        for start in range(0, len(ids), capacity)
    )
    actual = collect_rows(packed_df.orderBy("sequence_id", "offset"))
    assert (
        Counter(
            (row["doc_id"], row["piece"], row["start"], row["ids"]) for row in actual
        )
        == expected
    )
    sequences = defaultdict(bytes)
    for row in actual:
        assert (row["offset"], row["length"]) == (
            len(sequences[row["sequence_id"]]) // 4,
            len(row["ids"]) // 4,
        )
        sequences[row["sequence_id"]] += row["ids"]
    assert max(map(len, sequences.values())) <= 4 * capacity
    assert len(sequences) <= 1.01 * bin_search.bin_count_lower_bound(
        np.array([row["length"] for row in actual]), capacity
    )
    assert {
        row["sequence_id"]: row["ids"]
        for row in collect_rows(packing.assemble_sequences(packed_df))
    } == sequences

    repacked_df = packing.pack_pieces(
        pieces_df.repartition(5), capacity, pieces_per_shard=400
    )
    assert collect_rows(repacked_df.orderBy("sequence_id", "offset")) == actual


def test_packing_rejects_piece_exceeding_capacity(spark):
    pieces_df = spark.createDataFrame(
        [(1, 0, 11)], "doc_id bigint, piece int, length bigint"
    )
    with pytest.raises(Exception, match="1 to 10 tokens"):
        packing.pack_pieces(pieces_df, 10).collect()


def test_packing_preserves_columns_with_conflicting_names(spark):
    pieces_df = with_conflicting_columns(
        spark.range(5).selectExpr(
            "id AS doc_id", "0 AS piece", "3 AS length", "1 AS tie"
        )
    )
    packed_df = packing.pack_pieces(pieces_df, 7)
    assert (
        sorted(packed_df.drop("sequence_id", "offset").collect())
        == pieces_df.drop("sequence_id", "offset").collect()
    )
    assert sorted(row["offset"] for row in packed_df.collect()) == [0, 0, 0, 3, 3]
