"""Fixtures for building small test corpora."""

import pytest

from staylens.llm.tables import SCHEMAS

# Column names that the operators use internally and that may collide with input columns.
CONFLICTING_COLUMN_NAMES = (
    "size",
    "score",
    "kept",
    "group",
    "id",
    "weight",
    "count",
    "position",
    "row",
    "found",
    "spans",
    "digest",
    "shard",
    "trusted",
    "target",
    "segments",
    "token_ids",
    "place",
    "root",
    "vector",
)


@pytest.fixture
def crowded(table):
    """Return a factory for Parquet-backed corpus tables with an extra string column per conflicting name."""

    def make_table(name, rows):
        df = table(SCHEMAS[name], rows)
        return df.selectExpr(
            "*", *(f"'extra' AS `{column}`" for column in CONFLICTING_COLUMN_NAMES)
        )

    return make_table


@pytest.fixture
def corpus(crowded):
    """Return a factory that builds a documents table from texts, with IDs starting at 0."""
    return lambda texts: crowded(
        "documents",
        [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)],
    )
