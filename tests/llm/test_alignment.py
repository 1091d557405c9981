"""Test sparse matrix products against dense ones, and token alignments against per-text tokenizer output."""

import hashlib
import random
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from trendspark.llm import queries
from trendspark.llm.alignment import AlignedCorpus
from trendspark.llm.arrays import lengths_to_offsets
from trendspark.llm.sparse import Csr
from trendspark.llm.tokenizing import vocabulary_path
from trendspark.llm.vocabularies import Vocabulary

A, B = "byte_bpe_50k.json", "piece_bpe_32k.model"


@cache
def tokenizers():
    a = Tokenizer.from_file(vocabulary_path(A))
    a.encode_special_tokens = True
    return a, SentencePieceProcessor(model_file=vocabulary_path(B))


@cache
def spans_of(text):
    """Return each tokenizer's tokens as (id, start byte, end byte).

    Only the SentencePiece whitespace marker (U+2581) fails to round-trip, so texts containing it have no spans.
    """
    if not text or "▁" in text:
        return [], []
    a, b = tokenizers()
    encoded = a.encode(" " + text, add_special_tokens=False)
    b_ids = b.encode(text)
    b_lengths = [
        1 if b.is_byte(i) else len(b.id_to_piece(i).replace("▁", " ").encode())
        for i in b_ids
    ]
    sides = (encoded.ids, list(accumulate(map(len, encoded.tokens)))), (
        b_ids,
        list(accumulate(b_lengths)),
    )
    assert {ends[-1] for _, ends in sides} == {len(text.encode()) + 1}
    return [list(zip(ids, [0, *ends], ends)) for ids, ends in sides]


def reference_alignment_groups(text):
    """Return each alignment group as two lists of (position, id, start byte, end byte), one per tokenizer."""
    shared_boundaries = set.intersection(
        *({end for *_, end in side} for side in spans_of(text))
    )
    groups = [([], []) for _ in shared_boundaries]
    for side, spans in enumerate(spans_of(text)):
        group_index = 0
        for position, span in enumerate(spans):
            groups[group_index][side].append((position, *span))
            group_index += span[-1] in shared_boundaries
    return groups


def reference_report(rows):
    links, group_strings = [], []
    for _, text, *_ in rows:
        groups = [
            [[token[1] for token in side] for side in group]
            for group in reference_alignment_groups(text)
        ]
        group_strings.append(
            ";".join(
                "|".join(",".join(map(str, side)) for side in group) for group in groups
            )
        )
        links.append(Counter())
        for group in groups:
            for (a, n_a), (b, n_b) in product(
                *(Counter(side).items() for side in group)
            ):
                links[-1][a, b] += n_a * n_b
    doc_freq = Counter(pair for doc_links in links for pair in doc_links)
    max_doc_freq = defaultdict(int)
    for (a, _), count in doc_freq.items():
        max_doc_freq[a] = max(max_doc_freq[a], count)
    report = [
        {
            "doc_id": doc_id,
            "n_a": len(spans_of(text)[0]),
            "n_b": len(spans_of(text)[1]),
            "n_groups": group_str.count("|"),
        }
        | {
            "n_overlaps": len({end for side in spans_of(text) for *_, end in side}),
            "n_links": doc_links.total(),
        }
        | {
            "n_best": sum(
                n
                for pair, n in doc_links.items()
                if doc_freq[pair] == max_doc_freq[pair[0]]
            )
        }
        | {
            "count_sum": sum(n * doc_freq[pair] for pair, n in doc_links.items()),
            "groups": group_str,
        }
        for (doc_id, text, *_), doc_links, group_str in zip(rows, links, group_strings)
    ]
    return report, {
        (*pair, count, count == max_doc_freq[pair[0]])
        for pair, count in doc_freq.items()
    }


def edge_case_texts(n_texts):
    # Build synthetic texts from random fragments that tokenizers handle specially.
    parts = [
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\0",
        ".",
        ",",
        "'s",
        "a",
        "The",
        "ing",
        "12",
        "é",
        "é",
        "日本",
        "😀",
    ]
    parts += [
        "<s>",
        "</s>",
        "<unk>",
        "<0x41>",
        "<|endoftext|>",
        " ",
        "　",
        "﻿",
        "�",
        "ﬁ",
        "--",
        "=",
    ]
    rng = random.Random(0)
    return ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(n_texts)]


def to_csr(dense):
    rows, columns = np.nonzero(dense)
    return Csr(
        lengths_to_offsets(np.count_nonzero(dense, axis=1)),
        columns,
        dense[rows, columns],
        dense.shape[1],
    )


def assert_same_matrix(sparse, dense):
    for actual, expected in zip(sparse, to_csr(dense), strict=True):
        np.testing.assert_array_equal(actual, expected)


@pytest.mark.parametrize(
    "shape", [(7, 5, 9), (40, 30, 20), (1, 1, 1), (0, 3, 2), (3, 0, 2), (3, 2, 0)]
)
def test_sparse_matmul_matches_dense(shape):
    rng = np.random.default_rng(0)
    left, right = (
        rng.integers(1, 9, size) * (rng.random(size) < 0.3)
        for size in (shape[:2], shape[1:])
    )
    assert_same_matrix(to_csr(left) @ to_csr(right.T).transposed(), left @ right)
    chunks = list(to_csr(left).row_products(to_csr(right), most_terms=10))
    assert sum(chunk.n_rows for _, chunk in chunks) == len(left)
    for start_row, chunk in chunks:
        assert_same_matrix(chunk, left[start_row : start_row + chunk.n_rows] @ right)


@pytest.mark.parametrize(("side", "name"), [(0, A), (1, B)])
def test_fragment_encoding_matches_full_text_encoding(side, name):
    texts = edge_case_texts(3000)
    ids, offsets, is_lossless = Vocabulary(vocabulary_path(name)).encode(
        pa.array([" " + text for text in texts])
    )
    assert is_lossless.all()
    actual = [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
    assert actual == [[span[0] for span in spans_of(text)[side]] for text in texts]


def build_aligned_corpus(spark, rows):
    return AlignedCorpus(
        with_conflicting_columns(documents(spark, rows)),
        vocabulary_path(A),
        vocabulary_path(B),
    )


def test_group_and_overlap_links_match_reference(spark):
    rows = list(
        enumerate([*edge_case_texts(100), generate_text(0, 300), None, "", "a▁b"])
    )
    pairs = [
        (doc_id, group_index, a[0], b[0], a[1], b[1], min(a[3], b[3]) - max(a[2], b[2]))
        for doc_id, text in rows
        for group_index, group in enumerate(reference_alignment_groups(text))
        for a, b in product(*group)
    ]
    corpus = build_aligned_corpus(spark, rows)
    assert sorted(corpus.links().collect()) == [pair[:-1] for pair in pairs]
    assert (
        sorted(corpus.links(whole_groups=False).collect())
        == [pair for pair in pairs if pair[-1] > 0]
        != pairs
    )


def test_report_is_independent_of_broadcast_limit(spark):
    # The tokenizers' boundaries are misaligned in the last text, giving one group with hundreds of millions of links.
    texts = [
        *(generate_text(n, 30) for n in range(60)),
        *edge_case_texts(60),
        *["Hot copy."] * 60,
        "a▁b",
        "er" * 30_000,
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    corpus, (expected_report, expected_counts) = build_aligned_corpus(
        spark, rows
    ), reference_report(rows)
    assert max(row["n_links"] for row in expected_report) > 10**8
    assert set(map(tuple, corpus.pair_counts.collect())) == expected_counts
    for broadcast_limit in (0, 100, len(expected_counts) + 1):
        actual = Counter(map(tuple, corpus.report(broadcast_limit).collect()))
        assert actual == Counter(tuple(row.values()) for row in expected_report)


def test_token_alignments_query_matches_reference(spark, small):
    expected, _ = reference_report(
        [(row["doc_id"], row["text"]) for row in small.rows("documents")]
    )
    for row in expected:
        row["groups_sha256"] = (
            row["groups"] and hashlib.sha256(row["groups"].encode()).hexdigest()
        )
    assert_same_rows(queries.token_alignments(spark, small.folder), expected, "doc_id")
