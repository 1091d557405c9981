"""The corpus tables and their declared schemas."""

from trendspark.sources.tables import InputTable

DOCUMENTS = InputTable(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = InputTable("labels", "doc_id bigint, quality int, toxic int")
PAGES = InputTable("pages", "page_id bigint, url string, html string")
CONVERSATIONS = InputTable(
    "conversations", "conv_id bigint, turn bigint, role string, text string"
)
# Vectors may be stored as float or double; the Parquet reader widens float to double losslessly.
EMBEDDINGS = InputTable(
    "embeddings", "vec_id bigint, embedding array<double>, label int"
)
