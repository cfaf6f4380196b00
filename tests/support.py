"""Test helpers for building small tables and comparing results."""

import math
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staylens.plans import scratch
from staylens.sources.schemas import TABLE_SCHEMAS
from staylens.statements import inline_dependencies

START = datetime(2025, 3, 3, tzinfo=UTC)


def at(**offset):
    """Return START plus an offset given as timedelta keyword arguments."""
    return START + timedelta(**offset)


def write_rows(path, schema, rows):
    """Write tuples or dicts to Parquet. Dicts may omit columns; `schema` is a table name or a DDL string."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    )
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, arrow_schema), path)


def listing(line_no, **fields):
    """Build a catalogue row. By default the country is the Netherlands and the hotel code is `line_no`."""
    return {
        "line_no": line_no,
        "hotel_code": line_no,
        "county_name": "Netherlands",
    } | fields


def run_sql(data_dir, sql):
    """Run SQL in DuckDB and return an Arrow table. The SQL may reference the library's statements by name."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(inline_dependencies(sql)).to_arrow_table()


def to_sorted_tuples(data):
    """Return the rows of a DataFrame or Arrow table as tuples, sorted by their non-float values."""
    records = (data if isinstance(data, pa.Table) else data.toArrow()).to_pylist()

    def sort_key(row):
        non_floats = (value for value in row if not isinstance(value, float))
        return [
            (value is None, repr(value) if isinstance(value, list) else value)
            for value in non_floats
        ]

    return sorted((tuple(record.values()) for record in records), key=sort_key)


def _is_close(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    if isinstance(one, list | tuple) and isinstance(other, list | tuple):
        return len(one) == len(other) and all(map(_is_close, one, other))
    return one == other


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, with a float tolerance of 1e-9. An `expected` list must be presorted."""
    actual = to_sorted_tuples(actual)
    expected = expected if isinstance(expected, list) else to_sorted_tuples(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows in place of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} in place of {expected_row}"


def assert_matches_sql(result, data_dir, statement_name):
    expected = run_sql(data_dir, f"SELECT * FROM {statement_name}")
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)


def l2_normalize(vectors):
    matrix = np.array(list(vectors), dtype=np.float64)
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def valid_vectors(data_dir):
    """Return the valid rows of hotel_vectors as a pandas DataFrame, in arrival order (row_idx)."""
    sql = "SELECT row_idx, hotel_id, vector FROM valid_vectors WHERE source = 'hotel_vectors'"
    return run_sql(data_dir, sql).sort_by("row_idx").to_pandas()


def get_file_mtimes(folder):
    """Return the modification time of each file under a folder."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def compute_recall_at_k(results, probes, vectors):
    """Return the fraction of (probe_id, cosine) rows at least as similar as their probe's true k-th neighbour.

    `probes` maps a probe id to its vector and k. Each probe must have min(k, len(vectors)) result rows.
    """
    results = results.toPandas()
    item_vectors = l2_normalize(vectors)
    true_positives = 0
    for probe_id, (vector, k) in probes.items():
        cosines = results.cosine[results.probe_id == probe_id]
        ground_truth = np.sort(item_vectors @ l2_normalize(vector))[-k:]
        assert len(cosines) == len(ground_truth)
        true_positives += (cosines >= ground_truth[0] - 1e-6).sum()
    return true_positives / len(results)


def read_valid_probes(data_dir):
    """Return the vector and k of each valid row of vector_requests, keyed by probe id."""
    rows = pq.read_table(Path(data_dir) / "vector_requests.parquet").to_pylist()
    probes = {
        row["probe_id"]: (np.array(row["query_vector"] or [], float), row["top_k"])
        for row in rows
    }
    return {
        probe_id: (vector, k or 100)
        for probe_id, (vector, k) in probes.items()
        if len(vector) == 24
        and np.isfinite(vector).all()
        and vector.any()
        and (k is None or k > 0)
    }


def collect_shuffle_stats(df):
    """Execute the DataFrame and return the columns and row count of each shuffle in its final plan."""
    df.collect()

    def iter_shuffles(plan):
        if plan.nodeName() == "Exchange":
            yield list(plan.schema().fieldNames()), plan.metrics().apply(
                "shuffleRecordsWritten"
            ).value()
        children = [plan.children().apply(i) for i in range(plan.children().size())]
        for child in (
            [plan.plan()] if plan.nodeName().endswith("QueryStage") else children
        ):
            yield from iter_shuffles(child)

    return list(iter_shuffles(df._jdf.queryExecution().executedPlan().executedPlan()))


@contextmanager
def scratch_tables(spark, folder):
    """Redirect scratch tables to a folder. On exit, fill the yielded list with each one's columns and row count."""
    table_stats = []
    with patch.object(scratch, "_shared_folder", lambda _: str(folder)):
        yield table_stats
    datasets = (ds.dataset(path) for path in Path(folder).glob("staylens-*/rows"))
    table_stats += [
        (dataset.schema.names, dataset.count_rows()) for dataset in datasets
    ]
