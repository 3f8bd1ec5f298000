"""Helpers for comparing a job's output with its reference SQL query."""

import importlib
import importlib.util
from collections.abc import Callable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from apron.schemas import INPUT_TABLES
from apron.sources.tables import table_path


def get_reference_sql(job: Callable) -> str | None:
    """Return the SQL constant named after ``job`` in its package's ``sql`` module, if any."""
    module = f"{job.__module__.rpartition('.')[0]}.sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(
        importlib.import_module(module), job.__name__.removeprefix("run_").upper(), None
    )


def run_duckdb_query(input_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``input_dir``."""
    with duckdb.connect() as connection:
        for name, schema in INPUT_TABLES.items():
            path = Path(table_path(input_dir, name))
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT {', '.join(schema.names)} FROM '{files}'"
            )
        return connection.sql(query).to_arrow_table()


def _sort_rows(table: pa.Table) -> pa.Table:
    exact = {
        f.name: table[f.name] for f in table.schema if not pa.types.is_floating(f.type)
    }
    rounded = {
        name: pc.cast(table[name], pa.float32())
        for name in table.column_names
        if name not in exact
    }
    keys = pa.table(exact | rounded)
    return table.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                1e-8,
                1e-10,
                err_msg=field.name,
            )
        else:
            assert actual_col.equals(expected_col), field.name
