"""End-to-end tests for the predefined corpus queries and the corpus pipeline."""

import hashlib
import html
import os
import re
import subprocess
import sys
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate
from pathlib import Path
from textwrap import dedent

import duckdb
import numpy as np
import pytest

import corpus_pipeline
from tests.brute_force.formulas import group_rows
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_personal_data import PATTERNS, find_regex_matches
from tests.llm.test_quality import corpus_rows, is_good
from tests.llm.test_tokens import BYTE_BPE, WORD_BPE, reference_token_ids
from trendspark.llm import queries, sql
from trendspark.llm.tables import DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from trendspark.sources.scratch import materialize

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"
EXPECTED_SCHEMAS = {
    corpus_pipeline.run: f"{PIECE_SCHEMA}, ids binary",
    queries.packed_sequences: PIECE_SCHEMA,
    queries.document_licenses: "doc_id bigint, licenses string, n_matches bigint, containment double",
    queries.page_texts: "page_id bigint, url string, text string, n_chars bigint",
    queries.nearest_embeddings: "query_id bigint, rank int, vec_id bigint, score double",
    queries.near_duplicate_documents: "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean",
    queries.source_mix: (
        "doc_id bigint, size bigint, source_size bigint, target double, taken bigint, copies bigint, source string"
    ),
    queries.personal_data_spans: (
        "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string"
    ),
    queries.quality_scores: "doc_id bigint, held_out boolean, score double, predicted int, merit double",
    queries.near_duplicate_embeddings: "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
    queries.token_file_manifest: "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    queries.language_model_scores: (
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, "
        "score double, perplexity double"
    ),
    queries.token_alignments: (
        "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, "
        "groups_sha256 string, n_overlaps bigint"
    ),
}


def test_empty_tables_return_no_rows_with_expected_schema(spark, tmp_path):
    for table in (DOCUMENTS, EMBEDDINGS, LABELS, PAGES):
        spark.createDataFrame([], table.schema).limit(0).write.parquet(
            table.path(str(tmp_path))
        )

    def get_schema_and_rows(query):
        result = query(spark, str(tmp_path))
        return (
            ", ".join(f"{name} {dtype}" for name, dtype in result.dtypes),
            result.collect(),
        )

    with ThreadPoolExecutor(4) as pool:
        assert list(pool.map(get_schema_and_rows, EXPECTED_SCHEMAS)) == [
            (schema, []) for schema in EXPECTED_SCHEMAS.values()
        ]


@pytest.mark.parametrize(
    ("query", "statement", "table", "key"),
    [
        (
            queries.near_duplicate_documents,
            sql.NEAR_DUPLICATE_DOCUMENTS,
            DOCUMENTS,
            "doc_id",
        ),
        (
            queries.near_duplicate_embeddings,
            sql.NEAR_DUPLICATE_EMBEDDINGS,
            EMBEDDINGS,
            "vec_id",
        ),
        (queries.language_model_scores, sql.LANGUAGE_MODEL_SCORES, DOCUMENTS, "doc_id"),
    ],
    ids=["documents", "embeddings", "language model"],
)
def test_queries_match_reference_sql(spark, medium, query, statement, table, key):
    with duckdb.connect() as connection:
        connection.read_parquet(table.path(medium.folder)).create_view(table.name)
        result = connection.sql(statement)
        expected = [dict(zip(result.columns, row)) for row in result.fetchall()]
    assert_same_rows(query(spark, medium.folder), expected, key)


def test_queries_run_without_package_installed_on_workers(small, tmp_path):
    script = dedent(f"""
        import sys
        sys.path.insert(0, {str(Path(corpus_pipeline.__file__).parent)!r})
        from trendspark.llm import queries
        from trendspark.session import build_session
        spark = build_session(master="local[2]", settings={{"spark.sql.shuffle.partitions": "2"}})
        for query in (queries.near_duplicate_embeddings, queries.language_model_scores, queries.token_alignments):
            assert query(spark, {small.folder!r}).collect()
    """)
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=tmp_path,
        env=os.environ | {"PYTHONPATH": ""},
        check=True,
    )


def test_pii_digests_and_counts_match_regex_reference(spark, medium):
    expected = []
    for row in medium.rows("documents"):
        spans = find_regex_matches(row["text"])
        digest = hashlib.sha256(
            ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans).encode()
        ).hexdigest()
        counts = {
            f"n_{kind}": sum(span[0] == kind for span in spans) for kind in PATTERNS
        }
        expected.append({"doc_id": row["doc_id"], "base_sha256": digest} | counts)
    assert_same_rows(
        queries.personal_data_spans(spark, medium.folder).drop("spans"),
        expected,
        "doc_id",
    )


def test_page_texts_extracts_article_content(spark, medium):
    expected = []
    for page in medium.rows("pages"):
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<br?>", " ", b)).split())
                    for b in blocks
                ),
            )
        )
        expected.append(page | {"text": text, "n_chars": len(text)})
    assert_same_rows(queries.page_texts(spark, medium.folder), expected, "page_id")


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_packed_pieces_and_manifest_match_reference_token_ids(spark, small):
    doc_ids, texts = zip(
        *sorted((row["doc_id"], row["text"]) for row in small.rows("documents"))
    )
    expected_pieces = [
        {
            "doc_id": doc_id,
            "piece": start // 4096,
            "start": start,
            "length": len(token_ids[start : start + 4096]),
        }
        | {"ids_crc32": checksum(token_ids[start : start + 4096])}
        for doc_id, token_ids in zip(doc_ids, reference_token_ids(WORD_BPE, texts, 1))
        for start in range(0, len(token_ids), 4096)
    ]
    packed_df = queries.packed_sequences(spark, small.folder)
    assert_same_rows(
        packed_df.drop("sequence_id", "offset"), expected_pieces, "doc_id piece"
    )
    encoded = reference_token_ids(BYTE_BPE, texts, 0)
    manifest = zip(
        doc_ids,
        accumulate(map(len, encoded), initial=0),
        map(len, encoded),
        map(checksum, encoded),
    )
    assert sorted(queries.token_file_manifest(spark, small.folder).collect()) == list(
        manifest
    )


def test_source_mix_meets_targets_with_systematic_sampling(spark, medium):
    docs = {row["doc_id"]: row for row in medium.rows("documents")}
    by_source = dict(
        sorted(
            group_rows(
                collect_rows(queries.source_mix(spark, medium.folder)), "source"
            ).items()
        )
    )
    word_counts = {
        doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", row["text"] or ""))
        for doc_id, row in docs.items()
    }
    sizes = np.array(
        [
            sum(
                word_counts[row["doc_id"]]
                for row in group_rows(docs.values(), "source")[source]
            )
            for source in by_source
        ]
    )
    weights = np.resize([1.0, 2, 3], len(sizes))
    capped = np.zeros(len(sizes), bool)
    for _ in sizes:
        remaining_budget = sizes.sum() - 3 * sizes[capped].sum()
        targets = np.where(
            capped, 3 * sizes, remaining_budget * weights / weights[~capped].sum()
        )
        capped = targets >= 3 * sizes
    for rows, size, target in zip(by_source.values(), sizes, targets):
        assert all(
            (row["source_size"], row["target"]) == (size, pytest.approx(target))
            for row in rows
        )
        assert all(
            row["taken"]
            == row["copies"] * word_counts[row["doc_id"]]
            <= 3 * row["size"]
            for row in rows
        )
        # The copy counts share one sampling offset if and only if their cumulative rounding error spans less than 1.
        by_size = group_rows(rows, "size", order="size").values()
        rounding_errors = [
            sum(row["copies"] - target / size for row in group) for group in by_size
        ]
        assert np.ptp(np.cumsum([0, *rounding_errors])) < 1 + 1e-9


def test_quality_classifier_accuracy_on_holdout(spark, medium):
    scores = {
        row["doc_id"]: row
        for row in collect_rows(queries.quality_scores(spark, medium.folder))
    }
    holdout_ids = {
        doc_id for doc_id in scores if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert holdout_ids == {doc_id for doc_id, row in scores.items() if row["held_out"]}
    assert holdout_ids.isdisjoint(
        row["doc_id"] for row in queries.training_labels(spark, medium.folder).collect()
    )
    holdout_labels = [
        row for row in medium.rows("labels") if row["doc_id"] in holdout_ids
    ]
    assert (
        np.mean(
            [
                scores[row["doc_id"]]["predicted"] == row["quality"]
                for row in holdout_labels
            ]
        )
        >= 0.97
    )


def test_pipeline_applies_every_stage(spark, tmp_path):
    labels = [(doc_id, int(is_good(doc_id)), None) for doc_id in range(400)]
    spark.createDataFrame(labels, LABELS.schema).coalesce(1).write.parquet(
        LABELS.path(str(tmp_path))
    )
    # The email address is synthetic.
    original_text = (
        f"{generate_text('start', 100)} ann@example.org {generate_text('end', 100)}"
    )
    rows = [(doc_id, text, f"site{doc_id % 3}") for doc_id, text in corpus_rows()]
    rows += [
        (500, original_text, "site2"),
        (501, original_text + " more", "site2"),
        *edge_case_rows(),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    stage_outputs = {}
    for name, run_stage in corpus_pipeline.STAGES:
        input_dtypes = docs_df.dtypes
        docs_df = materialize(run_stage(spark, docs_df, str(tmp_path)), name)
        stage_outputs[name] = collect_rows(docs_df)
        assert docs_df.dtypes == input_dtypes or name == "packing"

    filtered, deduped, masked, mixed, _ = (
        Counter(row["doc_id"] for row in rows) for rows in stage_outputs.values()
    )
    assert [doc_id in filtered for doc_id in range(400)] == list(
        map(is_good, range(400))
    )
    assert (
        (filtered - deduped).keys() - {904} == {501}
        and max(deduped.values()) == 1
        and masked == deduped
    )
    (redacted_row,) = (row for row in stage_outputs["pii"] if row["doc_id"] == 500)
    assert redacted_row["text"] == original_text.replace("ann@example.org", "[EMAIL]")
    assert redacted_row["n_chars"] == len(redacted_row["text"])
    assert mixed.keys() <= masked.keys() and 1 < max(mixed.values()) <= 3
    lengths = map(
        len,
        reference_token_ids(
            WORD_BPE, [row["text"] for row in stage_outputs["source_mixing"]], 1
        ),
    )
    assert sum(row["length"] for row in stage_outputs["packing"]) == sum(lengths)
    assert (
        Counter(row["doc_id"] for row in stage_outputs["packing"] if row["piece"] == 0)
        == mixed
    )

    documents(spark, rows).write.parquet(DOCUMENTS.path(str(tmp_path)))
    sequences = collect_rows(
        corpus_pipeline.write_sequences(spark, str(tmp_path), f"{tmp_path}/sequences")
    )
    masked_token_ids = reference_token_ids(
        WORD_BPE, [row["text"] for row in stage_outputs["pii"]], 1
    )
    candidate_pieces = {
        (row["doc_id"], tuple(ids[start : start + 4096]))
        for row, ids in zip(stage_outputs["pii"], masked_token_ids)
        for start in range(0, len(ids), 4096)
    }
    written_pieces = {
        (doc_id, tuple(ids))
        for row in sequences
        for doc_id, ids in zip(
            row["doc_ids"],
            np.split(np.frombuffer(row["ids"], "<i4"), row["offsets"][1:]),
        )
    }
    sampled_ids = {doc_id for doc_id, _ in written_pieces}
    assert len(sampled_ids) > 100 and written_pieces == {
        piece for piece in candidate_pieces if piece[0] in sampled_ids
    }
