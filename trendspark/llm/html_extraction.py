"""Extract the main text of web pages by classifying each block with a recurrent labeller."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendspark.llm.arrays import iter_text_chunks
from trendspark.llm.block_examples import build_training_examples
from trendspark.llm.block_labeller import Weights, label_blocks, train_labeller
from trendspark.llm.html_blocks import BlockParser

_CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class LabellerSettings:
    """Training settings. At most ``sample_pages`` pages of up to ``sample_page_bytes`` each are sampled by hash.

    These limits apply only to training; extraction processes every page in full.
    """

    sample_pages: int = 400
    sample_page_bytes: int = 256 << 10
    composed_pages: int = 3000
    units: int = 16
    epochs: int = 6
    seed: int = 0


def fit_labeller(
    pages: DataFrame, settings: LabellerSettings = LabellerSettings()
) -> Weights:
    """Train on a sample of the ``html`` column and synthetic layouts built from it. Empty input is supported."""
    hashed_df = pages.select(
        "html", F.xxhash64(F.lit(settings.seed), "html").alias("draw")
    )
    hashed_df = hashed_df.filter(F.octet_length("html") <= settings.sample_page_bytes)
    # Compute the cutoff from the hashes first, so that tasks do not each send their own sample of full pages.
    cutoff = (
        hashed_df.select("draw")
        .distinct()
        .orderBy("draw")
        .limit(settings.sample_pages)
        .agg(F.max("draw"))
        .first()[0]
    )
    sample = (
        hashed_df.filter(F.col("draw") <= F.lit(cutoff))
        .select("html")
        .distinct()
        .toArrow()["html"]
        .to_pylist()
    )
    examples = build_training_examples(
        sorted(sample), settings.composed_pages, settings.seed
    )
    return train_labeller(examples, settings.units, settings.epochs, settings.seed)


def main_text_column(html: Column, labeller: Weights) -> Column:
    """Extract each page's article, dropping menus, headers, footers, sidebars, notices, ads, forms and comments.

    Blocks appear in document order, one per line, with character references decoded and whitespace collapsed.
    Scripts, styles and hidden elements are always excluded. Nulls and pages with no article return an empty string.
    """

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        parser = BlockParser()
        for batch in batches:
            texts = []
            for _, chunk in iter_text_chunks(
                [pa.record_batch({"text": batch})], most_bytes=_CHUNK_BYTES
            ):
                pages = [parser.blocks(page) for page in chunk.to_pylist()]
                articles = map(compress, pages, label_blocks(labeller, pages))
                texts.append(
                    pa.array(
                        [
                            "\n".join(block.text for block in blocks)
                            for blocks in articles
                        ],
                        pa.string(),
                    )
                )
            yield pa.concat_arrays(texts)

    return extract(html)


def extract_main_text(
    pages: DataFrame, settings: LabellerSettings = LabellerSettings()
) -> DataFrame:
    """Replace ``html`` with the ``text`` extracted by :func:`main_text_column` and its length, ``n_chars``.

    Other columns, duplicate rows and null ids are preserved. Existing ``text`` or ``n_chars`` columns are overwritten.
    """
    extracted_df = pages.withColumn(
        "text", main_text_column(F.col("html"), fit_labeller(pages, settings))
    ).drop("html")
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))
