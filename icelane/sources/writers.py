"""Validated writes to stored tables. Any constraint violation rejects the whole batch."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from icelane.operators.constraints import require_valid
from icelane.operators.layout import conform
from icelane.sources.filesystem import WorkingTable
from icelane.sources.store import StoredTable


def overwrite_rows(table: StoredTable, batch_df: DataFrame, run_time: datetime) -> int:
    """Overwrite the table with the batch, and return the batch's row count."""
    row_count = require_valid(batch_df, table.spec)
    table.replace(conform(batch_df, table.spec, run_time))
    return row_count


def upsert_rows(table: StoredTable, batch_df: DataFrame, run_time: datetime) -> int:
    """Upsert the batch on the table's key, and return the batch's row count.

    The batch is materialized once and written as a delta, without reading the existing rows.
    Omitted columns get their defaults, and matched rows preserve the columns that the table
    declares as `kept`. An empty batch writes nothing.
    """
    staged = WorkingTable(batch_df, "batch")
    row_count = require_valid(staged.rows, table.spec)
    if row_count:
        table.add(conform(staged.rows, table.spec, run_time))
        table.adopt()
    staged.release()
    return row_count
