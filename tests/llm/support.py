"""Synthetic text helpers and reference implementations of the operators."""

import random
import re
from importlib.resources import files

from staylens.llm.tables import SCHEMAS
from tests.support import run_sql, write_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "no break\u0085here",
    "😀 漢字 \x00 É",
    "12 345 !!",
]


def random_text(seed, num_words, alphabet="abcdefghij"):
    """Generate a text of `num_words` random words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 6))) for _ in range(num_words)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def collect_by_id(df):
    """Collect a DataFrame into a dict of rows keyed by the first column."""
    return {row[0]: row for row in df.collect()}


def reference_connected_components(ids, edges):
    """Map each ID to the minimum ID in its connected component."""
    labels = {node: node for node in ids}
    while pending_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def stated(data_dir, name):
    """Run one of the package's SQL statements in DuckDB and return the result."""
    return run_sql(
        data_dir, (files("staylens.llm") / "sql" / f"{name}.sql").read_text()
    )


def write_documents(data_dir, texts):
    """Write texts to the documents table in `data_dir`, with IDs starting at 0."""
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    write_rows(data_dir / "documents.parquet", SCHEMAS["documents"], rows)
