"""Predefined corpus queries over a data directory. Each runs on a full table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendspark.llm import mixing, packing, personal_data, quality, token_files
from trendspark.llm.alignment import AlignedCorpus
from trendspark.llm.anchors import CONTEXT_FREE_KINDS
from trendspark.llm.embedding_duplicates import (
    CosineRule,
    find_embedding_duplicate_groups,
)
from trendspark.llm.html_extraction import extract_main_text
from trendspark.llm.language_model import score_texts, train_language_model
from trendspark.llm.licenses import scan_licenses
from trendspark.llm.near_duplicates import NearDuplicateRule, find_near_duplicate_groups
from trendspark.llm.neighbours import find_nearest_neighbours
from trendspark.llm.tables import DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from trendspark.llm.tokenizing import vocabulary_path
from trendspark.sources.filesystem import join_path
from trendspark.sources.scratch import create_scratch_folder

SEQUENCE_TOKENS = 4096
SOURCE_WEIGHTS = (1, 2, 3)
PASS_SCORE = 0.7


def is_held_out() -> Column:
    """Return a predicate matching the 25% of documents whose labels are held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def training_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the quality labels of the training split."""
    return (
        LABELS.load(spark, sf_dir)
        .filter(~is_held_out())
        .select("doc_id", F.col("quality").alias("label"))
    )


def build_checksummed_pieces(docs: DataFrame) -> DataFrame:
    """Split documents into pieces of at most 4096 tokens, each with its ``ids`` and their CRC32 checksum."""
    pieces = packing.split_into_pieces(
        docs, vocabulary_path("word_bpe_49k.json"), end_id=1, capacity=SEQUENCE_TOKENS
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bin-pack documents into training sequences and return the sequence and offset of every piece."""
    return packing.pack_pieces(
        build_checksummed_pieces(DOCUMENTS.load(spark, sf_dir)).drop("ids"),
        SEQUENCE_TOKENS,
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's comma-separated licenses, number of matched notices and maximum containment."""
    return scan_licenses(DOCUMENTS.load(spark, sf_dir)).select(
        "doc_id",
        F.array_join("licenses", ",").alias("licenses"),
        F.size("matches").cast("long").alias("n_matches"),
        F.array_max("matches.containment").alias("containment"),
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main content of every web page as plain text."""
    return extract_main_text(PAGES.load(spark, sf_dir))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100, excluding itself."""
    vectors = EMBEDDINGS.load(spark, sf_dir)
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 100 == 0), k=10
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a similarity of at least 0.8 on four-word shingles."""
    return find_near_duplicate_groups(
        DOCUMENTS.load(spark, sf_dir),
        NearDuplicateRule(shingle_words=4, similarity=0.8),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plan how many words to sample per document, with source weights cycling through 1, 2, 3 and at most 3 epochs."""
    return mixing.plan_mix(
        DOCUMENTS.load(spark, sf_dir), mixing.cycled_weights(SOURCE_WEIGHTS)
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all PII spans of each document, plus counts and a digest for the four context-free kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return personal_data.find_personal_data(DOCUMENTS.load(spark, sf_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in CONTEXT_FREE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*CONTEXT_FREE_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label from a ranker trained without the held-out labels."""
    scores = quality.score_quality(
        DOCUMENTS.load(spark, sf_dir),
        training_labels(spark, sf_dir),
        pass_score=PASS_SCORE,
    )
    predicted = F.col("kept").cast("int").alias("predicted")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, "merit"
    )


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate links and group within its label, at cosine similarity 0.93 or higher."""
    return find_embedding_duplicate_groups(
        EMBEDDINGS.load(spark, sf_dir), CosineRule(cosine=0.93)
    )


def token_file_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents' token ids as ORC and return a per-document manifest of the written files."""
    path = join_path(create_scratch_folder(spark, "token-files"), "tokens")
    token_files.write_token_files(
        DOCUMENTS.load(spark, sf_dir),
        path,
        vocabulary_path("byte_bpe_50k.json"),
        end_id=0,
    )
    return token_files.build_token_manifest(token_files.read_token_files(spark, path))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model (80% training split) and a unigram baseline."""
    docs = DOCUMENTS.load(spark, sf_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    model = train_language_model(
        docs.filter(~held_out), create_scratch_folder(spark, "language-model")
    )
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    count_cols = "n_tokens", "n_known", train_tokens
    scores = score_texts(docs, model)
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        *count_cols,
        "base_score",
        "score",
        "perplexity",
    )


def token_alignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's alignment of byte-level and SentencePiece tokens, with corpus-wide link frequencies."""
    vocabularies = map(vocabulary_path, ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    report = AlignedCorpus(DOCUMENTS.load(spark, sf_dir), *vocabularies).report()
    digest = (
        F.when(F.col("n_groups") > 0, F.sha2("groups", 256))
        .otherwise("")
        .alias("groups_sha256")
    )
    return report.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        digest,
        "n_overlaps",
    )
