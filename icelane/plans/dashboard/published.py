"""Publish datasets to a store so that later sessions can query them by name.

Only dataset definitions are persisted, never their rows. A session therefore sees every load that
was committed before it registered the datasets.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from icelane.functions.literals import create_seed_table
from icelane.method import EDITION_TIMESTAMP
from icelane.operators.keyed import union_all
from icelane.plans.dashboard.views import (
    DASHBOARD_VIEW,
    ROUTE_COMPARISON_VIEW,
    VIEW_INPUTS,
    dashboard_rows,
    route_comparison_rows,
)
from icelane.plans.load.cargo import load_cargo_reports
from icelane.plans.load.routes import load_route_quotes
from icelane.plans.load.schema import prepare_tables
from icelane.plans.scoring.score_table import store_scores
from icelane.session import run_concurrently
from icelane.sources.catalog import (
    CARGO_REPORTS,
    CORRIDOR_METRICS,
    ROUTE_QUOTES,
    STRING,
)
from icelane.sources.filesystem import Location
from icelane.sources.spec import Field, TableSpec
from icelane.sources.store import Store
from icelane.sources.tables import Source, read_table

PUBLISHED_DATASETS_TABLE = TableSpec(
    "published_datasets",
    (Field("name", STRING), Field("definition", STRING)),
    key=("name",),
)

DATASET_DEFINITIONS = {
    "dashboard_view": dashboard_rows,
    "route_comparison_view": route_comparison_rows,
    "score_table": partial(read_table, spec=CORRIDOR_METRICS),
}

# Maps each dataset name to its definition and the measure summed in `DATASET_TOTALS_SQL`.
DATASETS = {
    DASHBOARD_VIEW: ("dashboard_view", "shipping_volume_mt"),
    ROUTE_COMPARISON_VIEW: ("route_comparison_view", "saving_pct"),
    CORRIDOR_METRICS.name: ("score_table", "potential"),
}

DATASET_TOTALS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS dataset, corridor_id, count(*) AS n_rows,
               CAST(sum({measure}) AS DECIMAL(28, 4)) AS total
        FROM {name} GROUP BY corridor_id""" for name, (_, measure) in DATASETS.items()
)


def publish_datasets(store: Store) -> None:
    """Publish both dashboard views and the score table, replacing any existing definitions."""
    rows = (
        {"name": name, "definition": definition}
        for name, (definition, _) in DATASETS.items()
    )
    store.table(PUBLISHED_DATASETS_TABLE).replace(
        create_seed_table(store.spark, rows, PUBLISHED_DATASETS_TABLE.schema)
    )


def register_datasets(spark: SparkSession, store_root: Location) -> list[str]:
    """Register a store's published datasets as temp views and return their names."""
    store = Store(spark, store_root)
    published = dict(store.table(PUBLISHED_DATASETS_TABLE).read().collect())
    tables = store.snapshot(VIEW_INPUTS)
    for name, definition in published.items():
        DATASET_DEFINITIONS[definition](spark, tables).createOrReplaceTempView(name)
    return sorted(published)


def _read_dataset_totals(
    spark: SparkSession, store_root: Location, stage: str
) -> DataFrame:
    reader_session = spark.newSession()
    register_datasets(reader_session, store_root)
    return reader_session.sql(DATASET_TOTALS_SQL).selectExpr(f"'{stage}' AS stage", "*")


def dashboard_catalog(
    spark: SparkSession,
    source: Source,
    store_root: Location | None = None,
    run_time: datetime = EDITION_TIMESTAMP,
) -> DataFrame:
    """Publish the datasets once, load cargo and routes, rescore, and report before/after totals.

    Returns each dataset's row count and total per corridor at the 'published' and 'refreshed'
    stages. Each stage queries the datasets by name from a new session, given only the store root.
    """
    store = Store(spark, store_root, source)
    prepare_tables(store, run_time)
    source_backed_tables = [
        table for table in map(store.table, VIEW_INPUTS) if not table.stands_alone()
    ]
    run_concurrently(spark, [table.compact for table in source_backed_tables])
    publish_datasets(store)
    published_totals = _read_dataset_totals(spark, store.root, "published")

    load_cargo_reports(store, read_table(spark, source, CARGO_REPORTS), run_time)
    load_route_quotes(store, read_table(spark, source, ROUTE_QUOTES), run_time)
    store_scores(store, run_time)
    # A union uses the session of its first input, so start with an empty DataFrame in the caller's.
    empty_df = create_seed_table(spark, [], published_totals.schema).limit(0)
    return union_all(
        [
            empty_df,
            published_totals,
            _read_dataset_totals(spark, store.root, "refreshed"),
        ]
    )
