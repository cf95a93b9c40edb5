"""Helpers for building small test tables and comparing Spark results with DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType

from icelane.sources.catalog import ALL_TABLES
from icelane.sources.spec import TableSpec

TABLES = {spec.name: spec for spec in ALL_TABLES}


def make_arrow_table(spec: TableSpec, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the spec's schema.

    Omitted columns are null, and decimal columns also accept floats.
    """
    decimal_columns = {
        field.name for field in spec.fields if isinstance(field.type, DecimalType)
    }
    records = [
        {
            k: Decimal(str(v)) if k in decimal_columns and v is not None else v
            for k, v in row.items()
        }
        for row in rows
    ]
    assert all(set(record) <= set(spec.columns) for record in records)
    return pa.Table.from_pylist(records, to_arrow_schema(spec.schema))


def write_tables(source_dir: Path, **rows_by_table: Iterable[Mapping]) -> str:
    """Write every table as Parquet and return the directory. Unspecified tables are empty."""
    assert set(rows_by_table) <= set(TABLES)
    source_dir.mkdir(parents=True, exist_ok=True)
    for name, spec in TABLES.items():
        pq.write_table(
            make_arrow_table(spec, rows_by_table.get(name, [])),
            source_dir / f"{name}.parquet",
        )
    return str(source_dir)


def connect_duckdb(source_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for path in Path(source_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so floating-point error cannot reorder rows with a key."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [round(value, 7) for value in row if isinstance(value, float)]


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance of 1e-9."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    mismatches = [
        (a, e) for a, e in zip(actual, expected) if not all(map(_values_match, a, e))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; the first is {mismatches[0][0]}, not {mismatches[0][1]}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_matches_sql(df: DataFrame, source_dir: str | Path, sql: str) -> None:
    """Assert that the schema and rows match DuckDB's result for the SQL on the source tables."""
    actual = df.toArrow()
    expected = connect_duckdb(source_dir).sql(sql).to_arrow_table()
    assert [(c.name, c.type) for c in actual.schema] == [
        (c.name, c.type) for c in expected.schema
    ]
    assert_same_rows(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )


def rows_by_key(df: DataFrame, *key_cols: str) -> dict:
    """Collect the rows into a dict indexed by the key columns, asserting that keys are unique."""
    rows = df.collect()
    keyed_rows = {
        row[key_cols[0]] if len(key_cols) == 1 else tuple(row[k] for k in key_cols): row
        for row in rows
    }
    assert len(keyed_rows) == len(rows)
    return keyed_rows


def column(df: DataFrame, name: str, *order_by: str) -> list:
    return [row[name] for row in (df.orderBy(*order_by) if order_by else df).collect()]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return get_physical_plan(df).rsplit("== Initial Plan ==", 1)[0]
