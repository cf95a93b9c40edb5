"""Table specifications: columns, constraints, defaults and keys."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType


@dataclass(frozen=True)
class Field:
    """A column definition. An omitted column gets `default`, or the run timestamp if `stamped`."""

    name: str
    type: DataType
    required: bool = False
    max_length: int | None = None
    between: tuple[int, int] | None = None
    default: object = None
    stamped: bool = False


def keep_all(rows: DataFrame) -> DataFrame:
    """Return `rows` unchanged. This is the `merge` function for append-only tables."""
    return rows


@dataclass(frozen=True)
class TableSpec:
    """A table definition. Rows are unique on `key` (null-safe); append-only logs have no key.

    New rows are upserted on `key`, or on `row_key` if keys may repeat, but `kept` columns retain
    their first written value. `precedence` columns are hidden ordering columns stored with each
    row: an incoming row that sorts lower on them does not replace the stored row.
    For other semantics, `merge` defines how existing and new rows are combined.
    `cluster_by` lists the columns that readers most often filter and group on.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    merge: Callable[[DataFrame], DataFrame] | None = None
    cluster_by: tuple[str, ...] = ()
    row_key: tuple[str, ...] = ()
    kept: tuple[str, ...] = ()
    precedence: tuple[Field, ...] = ()

    @property
    def sort_order(self) -> list[str]:
        """The columns that each file is sorted by, to enable data skipping."""
        return list(dict.fromkeys([*self.cluster_by, *self.key]))

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        """The Spark schema. Parquet does not enforce NOT NULL, so constraint checks handle it."""
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    def pick(self, *names: str) -> tuple[Field, ...]:
        """Return the named fields, for use in the spec of a derived table."""
        fields_by_name = {field.name: field for field in self.fields}
        return tuple(fields_by_name[name] for name in names)
