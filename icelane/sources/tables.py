"""Read a job's input tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from icelane.functions.literals import create_seed_table
from icelane.sources import filesystem
from icelane.sources.filesystem import Location
from icelane.sources.spec import TableSpec

# A job's input: either a folder containing `<table>.parquet` (a file or a folder of files) for
# each table, or a mapping of table names to DataFrames from the store, a catalog or a database.
Source = Location | Mapping[str, DataFrame]


class MissingTableError(LookupError):
    """Raised when a required table is missing from a job's source."""


def _require_table(tables: Mapping[str, DataFrame], spec: TableSpec) -> DataFrame:
    if spec.name not in tables:
        raise MissingTableError(f"there is no table {spec.name} among {sorted(tables)}")
    return tables[spec.name]


def table_path(folder: Location, spec: TableSpec) -> str:
    return filesystem.join_path(folder, f"{spec.name}.parquet")


def has_table(spark: SparkSession, source: Source, spec: TableSpec) -> bool:
    if isinstance(source, Mapping):
        return spec.name in source
    return filesystem.exists(spark, table_path(source, spec))


def read_table(spark: SparkSession, source: Source, spec: TableSpec) -> DataFrame:
    """Read a table with its declared types. For files, this skips schema inference from footers."""
    if isinstance(source, Mapping):
        df = _require_table(source, spec)
        actual_types = {column.name: column.dataType for column in df.schema}
        mismatched = [
            field
            for field in spec.fields
            if actual_types.get(field.name, field.type) != field.type
        ]
        casts = {field.name: df[field.name].cast(field.type) for field in mismatched}
        return df.withColumns(casts) if casts else df
    return spark.read.schema(spec.schema).parquet(table_path(source, spec))


def read_as_written(spark: SparkSession, source: Source, spec: TableSpec) -> DataFrame:
    """Read a table with its on-disk schema, which may be older than the declared one."""
    if isinstance(source, Mapping):
        return _require_table(source, spec)
    return spark.read.parquet(table_path(source, spec))


def empty_table(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """Return an empty table. `limit(0)` lets the optimizer eliminate joins against it."""
    return create_seed_table(spark, [], spec.schema).limit(0)
