"""Create the stored tables and migrate their schemas."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from icelane.method import EDITION_TIMESTAMP
from icelane.operators.layout import MigrationError, evolve, has_layout
from icelane.session import run_concurrently
from icelane.sources.catalog import (
    LOOKUP_TABLES,
    ROUTE_ARCHIVE,
    ROUTE_ECONOMICS,
    STORED_TABLES,
)
from icelane.sources.filesystem import Location
from icelane.sources.spec import TableSpec
from icelane.sources.store import Store, StoredTable
from icelane.sources.tables import Source, empty_table, has_table, read_table

log = logging.getLogger(__name__)


def prepare_table(table: StoredTable, run_time: datetime) -> None:
    """Create the table if it does not exist, or migrate it if its schema is outdated.

    An up-to-date table is left unchanged. A failed migration leaves the existing rows readable.
    """
    if not table.exists():
        log.info("creating %s", table.spec.name)
        table.replace(empty_table(table.spark, table.spec))
        return
    stored = table.read_as_written()
    if has_layout(stored, table.spec):
        return
    if table.has_additions():
        raise MigrationError(
            f"compact {table.spec.name} in its old layout before migrating it"
        )
    log.info("migrating %s", table.spec.name)
    table.replace(evolve(stored, table.spec, run_time))


def prepare_tables(
    store: Store, run_time: datetime, specs: Iterable[TableSpec] = STORED_TABLES
) -> None:
    run_concurrently(
        store.spark, [partial(prepare_table, store.table(s), run_time) for s in specs]
    )


def migrate_tables(store: Store, run_time: datetime) -> None:
    """Migrate existing tables to the current schema without creating missing ones."""
    prepare_tables(
        store, run_time, [spec for spec in STORED_TABLES if store.table(spec).exists()]
    )


def refresh_lookup_tables(store: Store) -> None:
    """Overwrite the store's lookup tables from its initial source, their source of truth."""
    copy_tasks = [
        partial(store.table(spec).replace, read_table(store.spark, store.initial, spec))
        for spec in LOOKUP_TABLES
        if has_table(store.spark, store.initial, spec)
    ]
    run_concurrently(store.spark, copy_tasks)


def import_initial_tables(store: Store) -> None:
    """Copy any tables still backed by the initial source into the store."""
    source_backed_tables = [
        table for table in map(store.table, STORED_TABLES) if not table.stands_alone()
    ]
    run_concurrently(store.spark, [table.compact for table in source_backed_tables])


def schema_setup(
    spark: SparkSession,
    source: Source,
    store_root: Location | None = None,
    run_time: datetime = EDITION_TIMESTAMP,
) -> DataFrame:
    """Initialise a store from the archived route table, which uses the legacy schema.

    The other three tables are created empty. Returns the migrated route table.
    """
    archive = read_table(spark, source, ROUTE_ARCHIVE)
    store = Store(spark, store_root, {ROUTE_ECONOMICS.name: archive})
    prepare_tables(store, run_time)
    return store.table(ROUTE_ECONOMICS).read()
