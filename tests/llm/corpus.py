"""Small synthetic corpora for the LLM tests."""

import random

from pyspark.sql import functions as F

from trendspark.llm.tables import DOCUMENTS, EMBEDDINGS

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """size rank key row copies member fingerprint node parent component_id kept score merit label spans
    matches piece length ids offset sequence_id shard _range _rank _tie block table content a_ids n_best position
    digest fault step edit _copies _slice word bits kind kinds row_key sieve0 crowd""".split()


def generate_text(seed, n_words):
    """Generate random words with punctuation and line breaks."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne tu ra se vo di pa ch en".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0] for word in words
    ).strip()


def documents(spark, rows):
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    records = [
        (doc_id, text, None, *(rest or ["web"]), text and len(text) or None)
        for doc_id, text, *rest in rows
    ]
    return spark.createDataFrame(records, DOCUMENTS.schema).coalesce(3)


def embeddings(spark, rows):
    """Create an embeddings DataFrame from (vec_id, vector, label) tuples."""
    records = [
        (vec_id, vec.tolist() if hasattr(vec, "tolist") else vec, label)
        for vec_id, vec, label in rows
    ]
    return spark.createDataFrame(records, EMBEDDINGS.schema).coalesce(3)


def with_conflicting_columns(df):
    return df.withColumns(
        {name: F.lit("other") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def edge_case_rows():
    """Return rows with null, empty, blank, non-ASCII and very long text, plus a duplicate and a null ID."""
    return [
        (-5, None, None),
        (900, "", "web"),
        (901, " \n\t ", ""),
        (902, "Größe 日本語 \U0001f600 naïve café", "Ünï"),
        (903, generate_text("long", 30_000), "web"),
        (904, generate_text("twice", 40), "web"),
        (904, generate_text("twice", 40), "web"),
        (None, generate_text("nameless", 40), "web"),
    ]


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component using label propagation."""
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids
