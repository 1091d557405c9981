"""Detection and redaction of personal data (PII). Both are narrow transformations and need no shuffle."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.llm.anchors import PII_KINDS, PiiScanner
from trendspark.llm.arrays import iter_text_chunks

_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


def find_personal_data(docs: DataFrame, kinds: Sequence[str] = PII_KINDS) -> DataFrame:
    """Return each row's ``doc_id`` and the PII ``spans`` (``kind``, ``start``, ``end``) in its full ``text``.

    Offsets are in code points and ``end`` is exclusive. Spans are sorted in the order of ``kinds``, then by start.
    Null and empty texts have no spans. Duplicate rows and null ids are preserved; other columns are ignored. Empty
    input returns no rows.
    """

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = PiiScanner(kinds)
        for batch, texts in iter_text_chunks(batches):
            spans = pa.array(
                [scanner.spans(text) for text in texts.to_pylist()], _SPANS_TYPE
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "spans": spans})

    schema = (
        "doc_id bigint, spans array<struct<kind: string, start: bigint, end: bigint>>"
    )
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan_batches, schema
    )


def redact_personal_data(
    docs: DataFrame, kinds: Sequence[str] = PII_KINDS
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``, preserving all rows and columns.

    Null texts and texts without PII are unchanged.
    """

    def redact_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = PiiScanner(kinds)
        for batch, _ in iter_text_chunks(batches):
            masked = pa.array(
                [text and scanner.redact(text) for text in batch["text"].to_pylist()],
                batch["text"].type,
            )
            yield batch.set_column(
                batch.schema.get_field_index("text"), batch.schema.field("text"), masked
            )

    return docs.mapInArrow(redact_batches, docs.schema)
