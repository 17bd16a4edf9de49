"""Helpers for building small inputs and comparing results."""

import io
import math
import os
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from motivemap.sources.schemas import INPUT_TABLES

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
}


def sample_data_dir(scale_factor: str) -> str:
    """Return the directory of the shared sample tables for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def march_timestamp(day: int) -> datetime:
    """Return noon UTC on the given day of March 2025."""
    return datetime(2025, 3, day, 12, tzinfo=UTC)


def make_app_vector_rows(vectors: np.ndarray) -> list[dict]:
    """Build ``app_vectors`` rows with a unique app ID for each vector."""
    return [
        {"original_id": f"app{n}", "embedding": row}
        for n, row in enumerate(vectors.tolist())
    ]


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an input table with nulls for missing values and default row IDs starting at 1."""
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in INPUT_TABLES[name].items()}
    )
    rows_with_ids = [
        {schema.names[0]: row_id, **row} for row_id, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(rows_with_ids, schema)


def write_inputs(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables as Parquet; unspecified tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.pop(name, [])), data_dir / f"{name}.parquet"
        )
    assert not tables, f"unknown tables: {list(tables)}"
    return str(data_dir)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query over the input tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan printed by ``df.explain()``."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and with float tolerance."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _schema_signature(actual) == _schema_signature(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(dtype: pa.DataType) -> str:
        return f"list<{dtype.value_type}>" if pa.types.is_list(dtype) else str(dtype)

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple[str, list[str]]:
        rounded_floats = [
            f"{value + 0.0:.7g}" for value in row if isinstance(value, float)
        ]
        return (
            repr([0.0 if isinstance(value, float) else value for value in row]),
            rounded_floats,
        )

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_equal(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
