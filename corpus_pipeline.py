"""Build training sequences from raw documents: filter, deduplicate, mask, mix and pack.

Each stage consumes the full output of the previous one. Its result is materialized as Parquet in the cluster's shared
directory and read back, so losing an executor recomputes at most part of one stage.

Every stage processes texts of any length without truncation and returns no rows for empty input. Extra columns,
regardless of name, pass through all stages except the last, which ignores them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendspark.llm.mixing import cycled_weights, mix_documents
from trendspark.llm.near_duplicates import drop_near_duplicates
from trendspark.llm.packing import assemble_sequences, pack_pieces
from trendspark.llm.personal_data import redact_personal_data
from trendspark.llm.quality import drop_low_quality
from trendspark.llm.queries import (
    SEQUENCE_TOKENS,
    SOURCE_WEIGHTS,
    build_checksummed_pieces,
    training_labels,
)
from trendspark.llm.tables import DOCUMENTS
from trendspark.sources.scratch import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality ranker accepts. If none is labelled low quality, all are kept.

    Null text is scored as empty. Identical texts, including duplicate rows, are kept or dropped together.
    """
    return drop_low_quality(docs, training_labels(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at a five-word shingle similarity threshold of 0.8, keeping the lowest id in each group.

    Rows with the same id are collapsed into one. Texts with no words and rows with a null id are all kept.
    """
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. Rows with null text keep their existing count.

    All rows are preserved, including duplicates and rows with a null id.
    """
    return redact_personal_data(docs).withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of words. Upsampled copies keep their id.

    Null text counts as zero words, a null source is its own group, and duplicate rows are sampled like any other.
    """
    return mix_documents(docs, cycled_weights(SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ``ids`` of all rows, including duplicates, into sequences of 4096. Null text is one EOS token."""
    packed_df = pack_pieces(build_checksummed_pieces(docs), SEQUENCE_TOKENS)
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("near_dedup", remove_near_duplicates),
    ("pii", mask_personal_data),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = DOCUMENTS.load(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def write_sequences(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Run the pipeline and write one row per training sequence to a new, persistent Parquet directory."""
    assemble_sequences(run(spark, sf_dir)).write.parquet(output)
    return spark.read.parquet(output)
